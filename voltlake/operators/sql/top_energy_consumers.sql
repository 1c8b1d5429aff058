-- Top five vehicles by energy drawn at the fixed 300 s interval, with their model.
WITH per_vehicle AS (
    SELECT vehicle_id,
           sum(greatest(coalesce(CASE WHEN isnan(power_consumption) THEN NULL ELSE power_consumption END, 0.0), 0.0)) AS drawn
    FROM telemetry_raw
    WHERE vehicle_id IS NOT NULL
    GROUP BY vehicle_id
),
dim AS (
    SELECT vehicle_id,
           CASE n % 4 WHEN 0 THEN 'Model A' WHEN 1 THEN 'Model B' WHEN 2 THEN 'Model C' WHEN 3 THEN 'Model D' END AS model
    FROM (SELECT vehicle_id, TRY_CAST(nullif(regexp_extract(vehicle_id, '([0-9]+)$', 1), '') AS HUGEINT) AS n
          FROM (SELECT DISTINCT vehicle_id FROM telemetry_raw))
)
SELECT p.vehicle_id, d.model,
       round(p.drawn * 300.0 / 3600.0 + sign(p.drawn) * 1e-9, 2) + 0.0 AS energy_kwh
FROM per_vehicle p JOIN dim d ON p.vehicle_id = d.vehicle_id
ORDER BY energy_kwh DESC NULLS LAST, p.vehicle_id ASC NULLS LAST
LIMIT 5
