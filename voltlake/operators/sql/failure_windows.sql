-- Failed runs per job and five-minute tumbling window.
SELECT job_name, to_timestamp(floor(epoch(started_at) / 300) * 300) AS window_start,
       to_timestamp(floor(epoch(started_at) / 300) * 300) + INTERVAL 300 SECOND AS window_end,
       count(*) AS failures
FROM job_runs
WHERE state = 'FAILED' AND started_at IS NOT NULL
GROUP BY job_name, window_start, window_end
ORDER BY job_name, window_start
