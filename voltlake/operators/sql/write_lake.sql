-- Readings re-landed under the UTC day of their timestamp.
SELECT vehicle_id, "timestamp", latitude, longitude, battery_soc, battery_voltage, battery_temperature,
       motor_temperature, speed, odometer, charging_status, power_consumption,
       CAST(timezone('UTC', "timestamp") AS DATE) AS date
FROM telemetry_raw
