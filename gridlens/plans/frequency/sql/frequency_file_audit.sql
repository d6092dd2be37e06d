WITH files AS (
    SELECT file_id,
           CASE WHEN regexp_full_match(file_name, '\d{4}_\d\d\.txt')
                THEN try_strptime(file_name, '%Y_%m.txt') END AS named
    FROM landing_files
    WHERE file_kind = 'frequency_raw'
), lines AS (
    SELECT *, lag(wall_time) OVER (PARTITION BY file_id, is_kept ORDER BY seq) AS previous FROM raw_lines
)
SELECT file_id, count(seq) AS n_lines, count(seq) - count(wall_time) AS n_bad_time,
       count(*) FILTER (is_kept) AS n_kept,
       count(wall_time) FILTER (NOT is_kept) AS n_repeated,
       count(*) FILTER (is_kept AND hz IS NULL) AS n_bad_value,
       count(*) FILTER (is_kept AND wall_time < previous) AS n_backwards,
       CASE WHEN named IS NOT NULL
            THEN count(*) FILTER (is_kept AND date_trunc('month', wall_time) <> named) END AS n_outside,
       day(last_day(named)) * 8640
           - count(*) FILTER (is_kept AND date_trunc('month', wall_time) = named AND second(wall_time) % 10 = 0)
           AS n_empty_slots
FROM files LEFT JOIN lines USING (file_id)
GROUP BY file_id, named
