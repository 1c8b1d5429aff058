-- Health score per vehicle from its rounded mean battery temperature.
WITH g AS (
    SELECT vehicle_id, avg(CASE WHEN isnan(battery_temperature) THEN NULL ELSE battery_temperature END) AS a
    FROM telemetry_raw GROUP BY vehicle_id
),
r AS (SELECT vehicle_id, round(a + sign(a) * 1e-9, 2) + 0.0 AS avg_batt_temp_c FROM g),
s AS (SELECT vehicle_id, avg_batt_temp_c, greatest(0.0, 100.0 - 2.0 * (avg_batt_temp_c - 25.0)) AS raw FROM r)
SELECT vehicle_id, avg_batt_temp_c,
       coalesce(round(raw + sign(raw) * 1e-9, 1) + 0.0, 0.0) AS health_score
FROM s
ORDER BY vehicle_id NULLS LAST
