-- The series that is profiled for each CSV export and each standing raw file, in line order.
WITH raw AS (
    SELECT file_id, seq, round(hz, 4) AS hz
    FROM raw_lines
    WHERE is_kept AND file_id IN (SELECT file_id FROM raw_deliveries)
)
SELECT file_id, seq, hz IS NULL AS was_filled,
       coalesce(hz, if(min(hz) OVER w = max(hz) OVER w, min(hz) OVER w, avg(hz) OVER w)) AS x
FROM raw
WINDOW w AS (PARTITION BY file_id)
QUALIFY x IS NOT NULL
UNION ALL
SELECT file_id, number, false, try_cast(split_part(line, ',', 3) AS DOUBLE)
FROM text_lines
WHERE file_kind = 'frequency_csv' AND number > 1 AND regexp_full_match(split_part(line, ',', 3), ' *-?\d+(\.\d+)? *')
