SELECT area_id, ts,
       coalesce(k.frequency_hz, avg(k.frequency_hz) OVER (PARTITION BY area_id)) AS frequency_hz,
       k.frequency_hz IS NULL AS was_missing
FROM kept_readings k
