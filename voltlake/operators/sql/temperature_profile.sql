-- Min, mean, exact discrete p95 and max of battery temperature.
WITH v AS (
    SELECT CASE WHEN isnan(battery_temperature) THEN NULL ELSE battery_temperature END AS x FROM telemetry_raw
),
hist AS (SELECT x, count(*) AS c FROM v WHERE x IS NOT NULL GROUP BY x),
cum AS (SELECT x, sum(c) OVER (ORDER BY x) AS cum FROM hist)
SELECT min(x) AS min_value, avg(x) AS mean_value,
       (SELECT min(x) FROM cum WHERE cum * 100 >= 95 * (SELECT sum(c) FROM hist)) AS p95_value,
       max(x) AS max_value
FROM v
