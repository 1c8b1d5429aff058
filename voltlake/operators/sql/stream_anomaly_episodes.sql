-- Chains of instants at which a rule fires, each at most 15 minutes after the one before.
WITH t AS (
    SELECT vehicle_id, "timestamp" AS t, charging_status,
           CASE WHEN NOT isnan(battery_temperature) THEN battery_temperature END AS bt,
           CASE WHEN NOT isnan(motor_temperature) THEN motor_temperature END AS mt,
           CASE WHEN NOT isnan(battery_soc) THEN battery_soc END AS soc,
           CASE WHEN NOT isnan(speed) THEN speed END AS speed
    FROM telemetry_raw WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL
), fired AS (
    SELECT vehicle_id, 'battery_temp_high' AS code, t, max(bt) AS peak FROM t WHERE bt > 38 GROUP BY ALL
    UNION ALL
    SELECT vehicle_id, 'motor_temp_high', t, max(mt) FROM t WHERE mt > 70 GROUP BY ALL
    UNION ALL
    SELECT vehicle_id, 'low_soc_while_driving', t, min(soc) FROM t
    WHERE soc < 15 AND speed > 0 AND NOT coalesce(charging_status, false) GROUP BY ALL
), marked AS (
    SELECT *, coalesce(t - lag(t) OVER (PARTITION BY vehicle_id, code ORDER BY t) > INTERVAL 15 MINUTES, true) AS new FROM fired
), numbered AS (
    SELECT *, sum(new::INT) OVER (PARTITION BY vehicle_id, code ORDER BY t) AS episode FROM marked
)
SELECT vehicle_id, code, min(t) AS started_at, max(t) AS ended_at, count(*) AS readings,
       CASE code WHEN 'low_soc_while_driving' THEN min(peak) ELSE max(peak) END AS peak
FROM numbered GROUP BY vehicle_id, code, episode
