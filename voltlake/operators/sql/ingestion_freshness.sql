-- Newest reading at or before 2026-09-29 00:00 UTC, hours since, and staleness over 25 hours.
WITH last AS (
    SELECT max("timestamp") AS last_reading FROM telemetry_raw
    WHERE "timestamp" IS NOT NULL AND "timestamp" <= TIMESTAMPTZ '2026-09-29 00:00:00+00'
)
SELECT last_reading,
       (epoch_us(TIMESTAMPTZ '2026-09-29 00:00:00+00') - epoch_us(last_reading)) / 3600000000.0 AS hours_since,
       coalesce((epoch_us(TIMESTAMPTZ '2026-09-29 00:00:00+00') - epoch_us(last_reading)) / 3600000000.0 > 25, true) AS stale
FROM last
