SELECT area_id, ts, year(ts)::INT AS ts_year, month(ts)::INT AS ts_month, reading_id, frequency_hz
FROM kept_readings
WHERE ts >= TIMESTAMPTZ '2022-09-01 00:00:00+00' AND ts < TIMESTAMPTZ '2023-03-01 00:00:00+00'
