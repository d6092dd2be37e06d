WITH ballots AS (
    SELECT area_id, ts, step, place - row_number() OVER (PARTITION BY area_id, step > 0 ORDER BY ts) AS island,
           (x - level_before) / step > 0.5 + 1e-9 AS is_new,
           (x_before - level_before) / step > 0.5 + 1e-9 AS follows_new
    FROM flagged_readings
    WHERE step IS NOT NULL
), counted AS (
    SELECT *, count(*) FILTER (is_new) OVER (episode ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              + count(*) FILTER (NOT is_new) OVER (episode ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n_wrong
    FROM ballots
    WINDOW episode AS (PARTITION BY area_id, step > 0, island ORDER BY ts)
), shifts AS (
    SELECT area_id, ts, step AS shift
    FROM counted
    WHERE is_new AND NOT follows_new
    QUALIFY row_number() OVER (PARTITION BY area_id, step > 0, island ORDER BY n_wrong, ts) = 1
), numbered AS (
    SELECT *, 1 + count(shift) OVER (PARTITION BY area_id ORDER BY ts) AS segment
    FROM flagged_readings LEFT JOIN shifts USING (area_id, ts)
)
SELECT area_id, segment, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_readings, count(spike) AS n_spikes,
       avg(if(spike IS NULL, x, level)) AS mean_mhz, max(shift) AS step_mhz
FROM numbered
GROUP BY area_id, segment
