SELECT area_id, ts, reading_id, (frequency_hz - nominal_hz) * 1000 AS deviation_mhz, n_dropped
FROM kept_readings
