SELECT area_id, strftime(ts, '%Y_%m.csv.zip') AS archive_name,
       row_number() OVER (PARTITION BY area_id, archive_name ORDER BY ts) - 1 AS seq,
       concat(seq, strftime(ts, ',%Y-%m-%d %H:%M:%S,'), printf('%.1f', (frequency_hz - nominal_hz) * 1000)) AS line
FROM kept_readings
