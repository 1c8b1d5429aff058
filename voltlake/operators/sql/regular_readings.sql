-- Mean of each measure per vehicle and 300-second slot, over distinct readings.
WITH known AS (
    SELECT DISTINCT * EXCLUDE (date), time_bucket(INTERVAL 300 SECONDS, "timestamp") AS slot
    FROM telemetry_raw WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT vehicle_id, slot AS "timestamp",
       avg(latitude) FILTER (NOT isnan(latitude)), avg(longitude) FILTER (NOT isnan(longitude)),
       avg(battery_soc) FILTER (NOT isnan(battery_soc)), avg(battery_voltage) FILTER (NOT isnan(battery_voltage)),
       avg(battery_temperature) FILTER (NOT isnan(battery_temperature)), avg(motor_temperature) FILTER (NOT isnan(motor_temperature)),
       avg(speed) FILTER (NOT isnan(speed)), avg(odometer) FILTER (NOT isnan(odometer)),
       avg(charging_status::INT) >= 0.5, avg(power_consumption) FILTER (NOT isnan(power_consumption)), count(*)
FROM known GROUP BY vehicle_id, slot
