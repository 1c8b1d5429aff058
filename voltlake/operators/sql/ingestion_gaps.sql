-- Silences over 25 hours per vehicle, closed ones and the one still open at 2026-09-29 00:00 UTC.
WITH ts AS (
    SELECT DISTINCT vehicle_id, "timestamp" AS t
    FROM telemetry_raw
    WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL
      AND "timestamp" <= TIMESTAMPTZ '2026-09-29 00:00:00+00'
),
pairs AS (
    SELECT vehicle_id, lag(t) OVER (PARTITION BY vehicle_id ORDER BY t) AS gap_start, t AS gap_end FROM ts
),
closed AS (
    SELECT vehicle_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours, false AS is_open
    FROM pairs WHERE gap_start IS NOT NULL
),
still_open AS (
    SELECT vehicle_id, max(t) AS gap_start, TIMESTAMPTZ '2026-09-29 00:00:00+00' AS gap_end,
           (epoch_us(TIMESTAMPTZ '2026-09-29 00:00:00+00') - epoch_us(max(t))) / 3600000000.0 AS gap_hours, true AS is_open
    FROM ts GROUP BY vehicle_id
)
SELECT * FROM closed WHERE gap_hours > 25
UNION ALL
SELECT * FROM still_open WHERE gap_hours > 25
ORDER BY vehicle_id, gap_start
