SELECT area_id, (row_number() OVER (PARTITION BY area_id ORDER BY ts) - 1)::INT AS position, ts, frequency_hz
FROM kept_readings
QUALIFY position < 10000
