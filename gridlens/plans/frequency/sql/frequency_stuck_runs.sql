WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY ts)
              - row_number() OVER (PARTITION BY area_id, frequency_hz ORDER BY ts) AS island
    FROM kept_readings
    WHERE frequency_hz IS NOT NULL
)
SELECT area_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_readings, frequency_hz
FROM numbered
GROUP BY area_id, island, frequency_hz
HAVING count(*) >= 6
