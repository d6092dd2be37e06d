WITH alive AS (
    SELECT DISTINCT area_id, ts
    FROM frequency_readings
    WHERE isfinite(frequency_hz) AND received_at <= ts + INTERVAL 2 HOUR
)
SELECT area_id, lag(ts) OVER (PARTITION BY area_id ORDER BY ts) AS gap_start, ts AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM alive
QUALIFY gap_seconds > 60
