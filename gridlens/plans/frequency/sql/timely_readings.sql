-- The first reading of each area and time among those received within two hours.
SELECT area_id, ts, reading_id, nominal_hz, CASE WHEN isfinite(frequency_hz) THEN frequency_hz END AS frequency_hz
FROM frequency_readings
WHERE received_at <= ts + INTERVAL 2 HOUR
QUALIFY row_number() OVER (PARTITION BY area_id, ts ORDER BY reading_id) = 1
