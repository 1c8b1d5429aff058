-- Chains of driving instants at most 15 minutes apart, with the energy drawn between their ends.
WITH instants AS (
    SELECT vehicle_id, "timestamp" AS t,
           max(speed) FILTER (NOT isnan(speed)) AS speed,
           min(odometer) FILTER (NOT isnan(odometer)) AS odometer,
           min(battery_soc) FILTER (NOT isnan(battery_soc)) AS soc,
           min(power_consumption) FILTER (NOT isnan(power_consumption)) AS power
    FROM telemetry_raw
    WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY ALL
), driving AS (
    SELECT *, coalesce(t - lag(t) OVER (PARTITION BY vehicle_id ORDER BY t) > INTERVAL 15 MINUTES, true) AS new
    FROM instants WHERE speed > 0
), numbered AS (
    SELECT *, sum(new::INT) OVER (PARTITION BY vehicle_id ORDER BY t) AS trip FROM driving
), ends AS (
    SELECT vehicle_id, trip, min(t) AS started_at, max(t) AS ended_at, max(speed) AS max_speed FROM numbered GROUP BY ALL
)
SELECT e.vehicle_id, started_at, ended_at, max_speed,
       CASE WHEN b.odometer >= a.odometer THEN b.odometer - a.odometer END AS distance_km,
       a.soc - b.soc AS soc_used,
       (SELECT coalesce(sum(greatest(i.power, 0)), 0) * 300 / 3600 FROM instants i
        WHERE i.vehicle_id = e.vehicle_id AND i.t BETWEEN started_at AND ended_at) AS energy_kwh
FROM ends e
JOIN instants a ON a.vehicle_id = e.vehicle_id AND a.t = started_at
JOIN instants b ON b.vehicle_id = e.vehicle_id AND b.t = ended_at
