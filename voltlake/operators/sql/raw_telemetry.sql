-- The lake as the raw table: twelve reading columns and the lake day as event_date.
SELECT vehicle_id, "timestamp", latitude, longitude, battery_soc, battery_voltage, battery_temperature,
       motor_temperature, speed, odometer, charging_status, power_consumption, date AS event_date
FROM telemetry_raw
