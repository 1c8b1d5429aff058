-- Vehicles with the most energy charged while flagged as charging.
WITH t AS (
    SELECT vehicle_id, charging_status,
           CASE WHEN isnan(power_consumption) THEN NULL ELSE power_consumption END AS p
    FROM telemetry_raw
),
g AS (
    SELECT vehicle_id,
           count(*) FILTER (WHERE charging_status) AS charging_intervals,
           sum(CASE WHEN charging_status THEN -p ELSE 0.0 END) AS charged
    FROM t GROUP BY vehicle_id
)
SELECT vehicle_id, charging_intervals,
       round(charging_intervals * 300.0 / 3600.0 + sign(charging_intervals) * 1e-9, 2) + 0.0 AS charging_hours,
       round(charged * 300.0 / 3600.0 + sign(charged) * 1e-9, 2) + 0.0 AS energy_charged_kwh
FROM g
ORDER BY energy_charged_kwh DESC NULLS LAST, vehicle_id ASC NULLS LAST
LIMIT 5
