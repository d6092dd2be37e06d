WITH filled AS (
    SELECT *, (frequency_hz - nominal_hz) * 1000 AS deviation,
           avg((frequency_hz - nominal_hz) * 1000) OVER (PARTITION BY area_id) AS area_mean
    FROM kept_readings
)
SELECT area_id, ts::DATE AS reading_date, count(*) AS n_readings, count(*) - count(deviation) AS n_missing,
       avg(coalesce(deviation, area_mean)) AS mean_deviation_mhz
FROM filled
GROUP BY ALL
