-- Energy drawn and charged (by the charging flag) per region and lake day.
WITH t AS (
    SELECT vehicle_id, date AS event_date, charging_status,
           CASE WHEN isnan(power_consumption) THEN NULL ELSE power_consumption END AS p
    FROM telemetry_raw WHERE vehicle_id IS NOT NULL
),
dim AS (
    SELECT vehicle_id,
           CASE n % 4 WHEN 0 THEN 'Maharashtra' WHEN 1 THEN 'Karnataka' WHEN 2 THEN 'Tamil Nadu' WHEN 3 THEN 'Gujarat' END AS region
    FROM (SELECT vehicle_id, TRY_CAST(nullif(regexp_extract(vehicle_id, '([0-9]+)$', 1), '') AS HUGEINT) AS n
          FROM (SELECT DISTINCT vehicle_id FROM telemetry_raw))
),
g AS (
    SELECT d.region, t.event_date, count(DISTINCT t.vehicle_id) AS vehicles, count(*) AS readings,
           sum(greatest(coalesce(p, 0.0), 0.0)) * 300.0 / 3600.0 AS drawn,
           sum(CASE WHEN charging_status THEN coalesce(-p, 0.0) ELSE 0.0 END) * 300.0 / 3600.0 AS charged
    FROM t JOIN dim d ON t.vehicle_id = d.vehicle_id
    GROUP BY d.region, t.event_date
)
SELECT region, event_date, vehicles, readings,
       round(drawn + sign(drawn) * 1e-9, 2) + 0.0 AS energy_drawn_kwh,
       round(charged + sign(charged) * 1e-9, 2) + 0.0 AS energy_charged_kwh
FROM g
ORDER BY region NULLS LAST, event_date
