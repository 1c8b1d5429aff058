-- Vehicles with the most readings strictly above the exact fleet-wide p95 of battery temperature.
WITH v AS (
    SELECT vehicle_id, CASE WHEN isnan(battery_temperature) THEN NULL ELSE battery_temperature END AS bt
    FROM telemetry_raw
),
hist AS (SELECT bt, count(*) AS c FROM v WHERE bt IS NOT NULL GROUP BY bt),
cum AS (SELECT bt, sum(c) OVER (ORDER BY bt) AS cum FROM hist),
p AS (SELECT min(bt) AS p FROM cum WHERE cum * 100 >= 95 * (SELECT sum(c) FROM hist))
SELECT vehicle_id,
       count(*) FILTER (WHERE bt > (SELECT p FROM p)) AS readings_above_p95,
       round(max(bt) + sign(max(bt)) * 1e-9, 2) + 0.0 AS max_batt_temp
FROM v
GROUP BY vehicle_id
HAVING count(*) FILTER (WHERE bt > (SELECT p FROM p)) > 0
ORDER BY readings_above_p95 DESC, vehicle_id ASC NULLS LAST
LIMIT 5
