-- The twelve reading columns in canonical order.
SELECT vehicle_id, "timestamp", latitude, longitude, battery_soc, battery_voltage, battery_temperature,
       motor_temperature, speed, odometer, charging_status, power_consumption
FROM telemetry_raw
