-- The first reading of each area and time, with a null value where it is missing.
SELECT area_id, ts, reading_id, nominal_hz,
       CASE WHEN isfinite(frequency_hz) THEN frequency_hz END AS frequency_hz,
       count(*) OVER (PARTITION BY area_id, ts) - 1 AS n_dropped
FROM frequency_readings
QUALIFY row_number() OVER (PARTITION BY area_id, ts ORDER BY reading_id) = 1
