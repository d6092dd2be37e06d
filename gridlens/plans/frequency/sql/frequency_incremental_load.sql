SELECT d.area_id, d.file_name, d.file_id, d.n_deliveries, count(seq) AS n_rows, count(seq) - count(hz) AS n_null,
       min(wall_time) AS first_time, max(wall_time) AS last_time, avg(hz) AS mean_hz
FROM raw_deliveries d LEFT JOIN raw_lines l ON l.file_id = d.file_id AND l.is_kept
GROUP BY ALL
