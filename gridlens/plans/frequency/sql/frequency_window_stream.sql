SELECT area_id, time_bucket(INTERVAL 15 MINUTE, ts) AS window_start, count(*) AS n_readings,
       count(*) - count(frequency_hz) AS n_missing,
       avg(frequency_hz) AS mean_hz, min(frequency_hz) AS min_hz, max(frequency_hz) AS max_hz,
       count(*) FILTER (frequency_hz NOT BETWEEN nominal_hz - 0.2 AND nominal_hz + 0.2) AS n_out_of_band
FROM kept_readings
GROUP BY ALL
