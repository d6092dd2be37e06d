SELECT area_id, file_name, seq, wall_time, round_even((hz - nominal_hz) * 1000 * 10, 0) / 10 AS deviation_mhz
FROM raw_lines
WHERE is_kept AND file_id IN (SELECT file_id FROM raw_deliveries)
