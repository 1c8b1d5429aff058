-- Mean SOC, battery temperature and voltage per model, over readings.
WITH t AS (
    SELECT vehicle_id,
           CASE WHEN isnan(battery_soc) THEN NULL ELSE battery_soc END AS soc,
           CASE WHEN isnan(battery_temperature) THEN NULL ELSE battery_temperature END AS bt,
           CASE WHEN isnan(battery_voltage) THEN NULL ELSE battery_voltage END AS v
    FROM telemetry_raw
    WHERE vehicle_id IS NOT NULL
),
dim AS (
    SELECT vehicle_id,
           CASE n % 4 WHEN 0 THEN 'Model A' WHEN 1 THEN 'Model B' WHEN 2 THEN 'Model C' WHEN 3 THEN 'Model D' END AS model
    FROM (SELECT vehicle_id, TRY_CAST(nullif(regexp_extract(vehicle_id, '([0-9]+)$', 1), '') AS HUGEINT) AS n
          FROM (SELECT DISTINCT vehicle_id FROM telemetry_raw))
)
SELECT d.model,
       round(avg(soc) + sign(avg(soc)) * 1e-9, 2) + 0.0 AS avg_soc,
       round(avg(bt) + sign(avg(bt)) * 1e-9, 2) + 0.0 AS avg_batt_temp,
       round(avg(v) + sign(avg(v)) * 1e-9, 2) + 0.0 AS avg_voltage
FROM t JOIN dim d ON t.vehicle_id = d.vehicle_id
GROUP BY d.model
ORDER BY d.model NULLS LAST
