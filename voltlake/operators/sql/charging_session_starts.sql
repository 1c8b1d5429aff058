-- Charging readings whose previous reading of the same vehicle was not charging, null or absent.
WITH ordered AS (
    SELECT vehicle_id, "timestamp", battery_soc, charging_status,
           lag(charging_status) OVER (
               PARTITION BY vehicle_id
               ORDER BY "timestamp" ASC NULLS FIRST,
                        CASE WHEN charging_status IS NULL THEN 0 WHEN NOT charging_status THEN 1 ELSE 2 END,
                        battery_soc ASC NULLS FIRST
           ) AS prev
    FROM telemetry_raw
)
SELECT vehicle_id, "timestamp", battery_soc
FROM ordered
WHERE charging_status AND NOT coalesce(prev, false)
ORDER BY vehicle_id NULLS LAST, "timestamp" NULLS FIRST
