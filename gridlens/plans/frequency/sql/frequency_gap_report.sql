SELECT area_id, lag(ts) OVER (PARTITION BY area_id ORDER BY ts) AS gap_start, ts AS gap_end,
       ceil((epoch_us(gap_end) - epoch_us(gap_start)) / 1e7)::BIGINT - 1 AS missing_slots
FROM kept_readings
QUALIFY gap_end > gap_start + INTERVAL 10 SECOND
