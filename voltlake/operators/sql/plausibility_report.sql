-- Readings breaking each physical plausibility rule; NaN breaks its rule, NULL breaks none.
SELECT 'soc_range' AS rule,
       count(*) FILTER (WHERE battery_soc IS NOT NULL AND (isnan(battery_soc) OR NOT (battery_soc BETWEEN 0 AND 100))) AS violations
FROM telemetry_raw
UNION ALL
SELECT 'speed_non_negative', count(*) FILTER (WHERE speed IS NOT NULL AND (isnan(speed) OR speed < 0)) FROM telemetry_raw
UNION ALL
SELECT 'odometer_non_negative', count(*) FILTER (WHERE odometer IS NOT NULL AND (isnan(odometer) OR odometer < 0)) FROM telemetry_raw
UNION ALL
SELECT 'battery_temperature_range',
       count(*) FILTER (WHERE battery_temperature IS NOT NULL
                        AND (isnan(battery_temperature) OR NOT (battery_temperature BETWEEN -40 AND 120)))
FROM telemetry_raw
UNION ALL
SELECT 'charging_power_non_positive',
       count(*) FILTER (WHERE charging_status AND power_consumption IS NOT NULL
                        AND (isnan(power_consumption) OR power_consumption > 0))
FROM telemetry_raw
