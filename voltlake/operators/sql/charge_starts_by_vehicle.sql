-- Charging sessions per vehicle and the mean SOC at their start, lowest first.
WITH ordered AS (
    SELECT vehicle_id, battery_soc, charging_status,
           lag(charging_status) OVER (
               PARTITION BY vehicle_id
               ORDER BY "timestamp" ASC NULLS FIRST,
                        CASE WHEN charging_status IS NULL THEN 0 WHEN NOT charging_status THEN 1 ELSE 2 END,
                        battery_soc ASC NULLS FIRST
           ) AS prev
    FROM telemetry_raw
),
starts AS (
    SELECT vehicle_id, CASE WHEN isnan(battery_soc) THEN NULL ELSE battery_soc END AS soc
    FROM ordered WHERE charging_status AND NOT coalesce(prev, false)
)
SELECT vehicle_id, count(*) AS sessions,
       round(avg(soc) + sign(avg(soc)) * 1e-9, 2) + 0.0 AS avg_soc_at_start
FROM starts
GROUP BY vehicle_id
ORDER BY avg_soc_at_start ASC NULLS LAST, vehicle_id ASC NULLS LAST
