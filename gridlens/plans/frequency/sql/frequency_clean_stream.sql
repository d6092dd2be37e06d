SELECT area_id, ts, reading_id, round_even((frequency_hz - nominal_hz) * 1000 * 10, 0) / 10 AS deviation_mhz
FROM timely_readings
