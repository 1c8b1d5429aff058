-- Fleet-wide count of charging sessions and the SOC at which they start.
WITH ordered AS (
    SELECT battery_soc, charging_status,
           lag(charging_status) OVER (
               PARTITION BY vehicle_id
               ORDER BY "timestamp" ASC NULLS FIRST,
                        CASE WHEN charging_status IS NULL THEN 0 WHEN NOT charging_status THEN 1 ELSE 2 END,
                        battery_soc ASC NULLS FIRST
           ) AS prev
    FROM telemetry_raw
),
starts AS (
    SELECT CASE WHEN isnan(battery_soc) THEN NULL ELSE battery_soc END AS soc
    FROM ordered WHERE charging_status AND NOT coalesce(prev, false)
)
SELECT count(*) AS charging_sessions,
       round(avg(soc) + sign(avg(soc)) * 1e-9, 2) + 0.0 AS avg_soc_at_charge_start,
       round(min(soc) + sign(min(soc)) * 1e-9, 2) + 0.0 AS min_soc_at_charge_start,
       round(max(soc) + sign(max(soc)) * 1e-9, 2) + 0.0 AS max_soc_at_charge_start
FROM starts
