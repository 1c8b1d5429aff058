-- Actual against expected (288) readings per vehicle and lake day.
SELECT vehicle_id, date AS event_date, count(*) AS actual, CAST(288 AS BIGINT) AS expected,
       count(*) / 288.0 AS completeness
FROM telemetry_raw
GROUP BY vehicle_id, date
ORDER BY vehicle_id NULLS LAST, event_date
