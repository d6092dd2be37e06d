-- The data lines of the raw files. is_kept marks the first line of each readable time.
WITH fields AS (
    SELECT *, trim(split_part(line, ';', 1), ' ') AS time_text, trim(split_part(line, ';', 2), ' ') AS value_text
    FROM text_lines
    WHERE file_kind = 'frequency_raw' AND number BETWEEN 3 AND n_lines - 1
)
SELECT file_id, area_id, file_name, coalesce(nominal_hz, 50) AS nominal_hz, number - 3 AS seq,
       CASE WHEN regexp_full_match(time_text, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_strptime(time_text, '%d/%m/%Y %H:%M:%S') END AS wall_time,
       CASE WHEN regexp_full_match(value_text, '-?\d+(,\d+)?')
            THEN try_cast(replace(value_text, ',', '.') AS DOUBLE) END AS hz,
       wall_time IS NOT NULL AND seq = min(seq) OVER (PARTITION BY file_id, wall_time) AS is_kept
FROM fields
