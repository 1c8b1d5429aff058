-- The fact table: every raw row in fact column order.
SELECT vehicle_id, "timestamp", date AS event_date, battery_soc, battery_voltage, battery_temperature,
       motor_temperature, speed, odometer, power_consumption, charging_status, latitude, longitude
FROM telemetry_raw
