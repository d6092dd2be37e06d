WITH placed AS (
    SELECT *, (frequency_hz - nominal_hz) * 1000 AS mhz, epoch_us(ts) - epoch_us(date_trunc('month', ts)) AS elapsed
    FROM kept_readings
)
SELECT area_id, date_trunc('month', ts)::DATE AS month,
       (elapsed * 1200 // (day(last_day(ts)) * 86400000000))::INT AS pixel,
       count(mhz) AS n_values, min(mhz) AS min_mhz, max(mhz) AS max_mhz
FROM placed
GROUP BY ALL
