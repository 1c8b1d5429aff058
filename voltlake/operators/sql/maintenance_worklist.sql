-- Vehicles anomalous on 24 September in Kolkata, or silent for over 25 hours at 18:00 UTC.
WITH known AS (
    SELECT *, CAST("timestamp" + INTERVAL 330 MINUTES AS TIMESTAMP)::DATE = DATE '2026-09-24' AS today,
           CASE WHEN isnan(battery_temperature) THEN NULL ELSE battery_temperature END > 38 AS hot_battery,
           CASE WHEN isnan(motor_temperature) THEN NULL ELSE motor_temperature END > 70 AS hot_motor,
           battery_soc < 15 AND NOT isnan(speed) AND speed > 0 AND NOT charging_status AS low_soc
    FROM telemetry_raw
    WHERE vehicle_id IS NOT NULL AND "timestamp" <= TIMESTAMPTZ '2026-09-24 18:00:00+00'
), found AS (
    SELECT vehicle_id, max("timestamp") AS last_seen,
           coalesce(bool_or(today AND hot_battery), false) AS a, coalesce(bool_or(today AND hot_motor), false) AS b,
           coalesce(bool_or(today AND low_soc), false) AS c,
           count(DISTINCT "timestamp") FILTER (today AND (hot_battery OR hot_motor OR low_soc)) AS anomalous_readings
    FROM known GROUP BY vehicle_id
), listed AS (
    SELECT *, list_filter([CASE WHEN a THEN 'battery_temp_high' END, CASE WHEN b THEN 'motor_temp_high' END,
                           CASE WHEN c THEN 'low_soc_while_driving' END,
                           CASE WHEN last_seen < TIMESTAMPTZ '2026-09-23 17:00:00+00' THEN 'silent' END], lambda x: x IS NOT NULL) AS reasons
    FROM found
)
SELECT l.vehicle_id, reasons, last_seen, anomalous_readings, h.health_score
FROM listed l LEFT JOIN health_store h USING (vehicle_id) WHERE len(reasons) > 0
