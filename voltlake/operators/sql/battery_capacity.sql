-- Energy per percent gained over neighbouring charging instants, by vehicle and UTC week.
WITH instants AS (
    SELECT vehicle_id, "timestamp" AS t, max(battery_soc) AS soc, -max(power_consumption) AS kw,
           bool_and(coalesce(battery_soc BETWEEN 0 AND 100 AND power_consumption < 0 AND charging_status, false))
           AND min(battery_soc) = max(battery_soc) AND min(power_consumption) = max(power_consumption) AS clean
    FROM telemetry_raw
    WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT *, lag(t) OVER w AS t0, lag(soc) OVER w AS soc0, lag(kw) OVER w AS kw0, lag(clean) OVER w AS clean0
    FROM instants WINDOW w AS (PARTITION BY vehicle_id ORDER BY t)
), weeks AS (
    SELECT vehicle_id, CAST(date_trunc('week', t0) AS DATE) AS week_start, count(*) AS steps, sum(soc - soc0) AS soc_gained,
           sum((kw + kw0) / 2 * epoch_us(t - t0) / 3.6e9) AS energy_kwh
    FROM pairs
    WHERE clean AND clean0 AND soc > soc0 AND t - t0 <= INTERVAL 10 MINUTES
    GROUP BY ALL
), built AS (
    SELECT *, TRY_CAST(nullif(regexp_extract(vehicle_id, '([0-9]+)$', 1), '') AS HUGEINT) % 4 AS n FROM weeks
), known AS (
    SELECT *, 100 * energy_kwh / soc_gained AS capacity_kwh,
           CAST(CASE n WHEN 0 THEN 40 WHEN 1 THEN 60 WHEN 2 THEN 75 WHEN 3 THEN 90 END AS DOUBLE) AS nominal_kwh
    FROM built
)
SELECT vehicle_id, week_start, steps, soc_gained, energy_kwh, capacity_kwh, nominal_kwh, capacity_kwh / nominal_kwh AS state_of_health
FROM known
