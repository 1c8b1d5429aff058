-- Each reading with the ordered codes of the rules that fire under the stream defaults.
WITH t AS (
    SELECT *,
           coalesce(CASE WHEN isnan(battery_temperature) THEN NULL ELSE battery_temperature END, 0) AS bt,
           coalesce(CASE WHEN isnan(motor_temperature) THEN NULL ELSE motor_temperature END, 0) AS mt,
           coalesce(CASE WHEN isnan(battery_soc) THEN NULL ELSE battery_soc END, 100) AS soc,
           coalesce(CASE WHEN isnan(speed) THEN NULL ELSE speed END, 0) AS spd,
           coalesce(charging_status, false) AS chg
    FROM telemetry_raw
)
SELECT vehicle_id, "timestamp", battery_soc, battery_temperature, motor_temperature, speed, charging_status,
       list_filter([CASE WHEN bt > 38 THEN 'battery_temp_high' END,
                    CASE WHEN mt > 70 THEN 'motor_temp_high' END,
                    CASE WHEN soc < 15 AND spd > 0 AND NOT chg THEN 'low_soc_while_driving' END], lambda x: x IS NOT NULL)
       AS anomaly_reasons
FROM t
