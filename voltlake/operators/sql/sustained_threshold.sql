-- Minutes ending five consecutive minutes whose mean backlog is above 10,000.
WITH m AS (
    SELECT subscription, to_timestamp(floor(epoch(sample_time) / 60) * 60) AS period_start,
           avg(undelivered_messages) AS mean_value
    FROM backlog_samples WHERE sample_time IS NOT NULL
    GROUP BY subscription, period_start
),
b AS (SELECT * FROM m WHERE mean_value > 10000),
r AS (
    SELECT subscription, period_start, mean_value,
           count(*) OVER (PARTITION BY subscription ORDER BY period_start
                          RANGE BETWEEN INTERVAL 240 SECONDS PRECEDING AND CURRENT ROW) AS run
    FROM b
)
SELECT subscription, period_start, mean_value FROM r WHERE run >= 5
ORDER BY subscription, period_start
