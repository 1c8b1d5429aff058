-- Fact rows and distinct lake days.
SELECT count(*) AS rows, count(DISTINCT date) AS days FROM telemetry_raw
