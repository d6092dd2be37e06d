WITH received AS (SELECT *, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay FROM frequency_readings)
SELECT area_id, time_bucket(INTERVAL 15 MINUTE, received_at) AS window_start, count(*) AS n_received,
       count(*) FILTER (delay > 7200) AS n_late, count(*) FILTER (isfinite(frequency_hz) IS NOT TRUE) AS n_missing,
       max(delay) AS max_delay_s
FROM received
GROUP BY ALL
