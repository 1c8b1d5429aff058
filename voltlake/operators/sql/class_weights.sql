-- Per-label weights n / (2 * rows) over the labelled nightly feature rows.
WITH rollup AS (
WITH t AS (
    SELECT vehicle_id, date AS event_date, charging_status,
           CASE WHEN isnan(battery_soc) THEN NULL ELSE battery_soc END AS soc,
           CASE WHEN isnan(battery_temperature) THEN NULL ELSE battery_temperature END AS bt,
           CASE WHEN isnan(battery_voltage) THEN NULL ELSE battery_voltage END AS v,
           CASE WHEN isnan(motor_temperature) THEN NULL ELSE motor_temperature END AS mt,
           CASE WHEN isnan(speed) THEN NULL ELSE speed END AS spd,
           CASE WHEN isnan(power_consumption) THEN NULL ELSE power_consumption END AS p
    FROM telemetry_raw
),
g AS (
    SELECT vehicle_id, event_date, avg(soc) AS a_soc, min(soc) AS m_soc, avg(bt) AS a_bt, max(bt) AS m_bt,
           avg(v) AS a_v, stddev_samp(v) AS sd_v, avg(mt) AS a_mt, avg(spd) AS a_spd, avg(p) AS a_p,
           sum(greatest(coalesce(p, 0.0), 0.0)) * 300.0 / 3600.0 AS e,
           count(*) FILTER (WHERE charging_status) AS charging_intervals,
           count(*) AS reading_count
    FROM t GROUP BY vehicle_id, event_date
)
SELECT vehicle_id, event_date,
       round(a_soc + sign(a_soc) * 1e-9, 2) + 0.0 AS avg_soc,
       round(m_soc + sign(m_soc) * 1e-9, 2) + 0.0 AS min_soc,
       round(a_bt + sign(a_bt) * 1e-9, 2) + 0.0 AS avg_batt_temp,
       round(m_bt + sign(m_bt) * 1e-9, 2) + 0.0 AS max_batt_temp,
       round(a_v + sign(a_v) * 1e-9, 2) + 0.0 AS avg_voltage,
       round(sd_v + sign(sd_v) * 1e-9, 4) + 0.0 AS voltage_stddev,
       round(a_mt + sign(a_mt) * 1e-9, 2) + 0.0 AS avg_motor_temp,
       round(a_spd + sign(a_spd) * 1e-9, 2) + 0.0 AS avg_speed,
       round(a_p + sign(a_p) * 1e-9, 3) + 0.0 AS avg_power,
       round(e + sign(e) * 1e-9, 2) + 0.0 AS daily_energy_kwh,
       charging_intervals, reading_count
FROM g
),
hist AS (SELECT max_batt_temp AS x, count(*) AS c FROM rollup WHERE max_batt_temp IS NOT NULL GROUP BY max_batt_temp),
cum AS (SELECT x, sum(c) OVER (ORDER BY x) AS cum FROM hist),
p AS (SELECT min(x) AS p FROM cum WHERE cum * 100 >= 95 * (SELECT sum(c) FROM hist)),
labelled AS (SELECT rollup.*, max_batt_temp > (SELECT p FROM p) AS is_anomaly FROM rollup),
features AS (
    SELECT l.vehicle_id, l.event_date, l.avg_soc, l.min_soc, l.avg_batt_temp, l.max_batt_temp, l.avg_voltage, l.voltage_stddev, l.avg_motor_temp, l.avg_speed, l.avg_power, l.daily_energy_kwh, l.charging_intervals,
           coalesce(h.health_score, 100.0) AS health_score,
           coalesce(h.total_energy_kwh, l.daily_energy_kwh) AS lifetime_energy_kwh,
           coalesce(h.charging_hours, l.charging_intervals / 12.0) AS lifetime_charging_hours,
           l.is_anomaly
    FROM labelled l LEFT JOIN health_store h ON l.vehicle_id = h.vehicle_id
),
counts AS (SELECT is_anomaly, count(*) AS rows FROM features WHERE is_anomaly IS NOT NULL GROUP BY is_anomaly)
SELECT is_anomaly, rows, (SELECT sum(rows) FROM counts) / (2.0 * rows) AS weight
FROM counts
ORDER BY is_anomaly
