WITH steps AS (
    SELECT area_id, ts, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY area_id ORDER BY ts))) / 1e6 AS step
    FROM latest_quotes
), commonest AS (
    SELECT area_id, step AS step_seconds
    FROM steps
    WHERE step IS NOT NULL
    GROUP BY area_id, step
    QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY count(*) DESC, step) = 1
)
SELECT area_id, count(*) AS n, min(ts) AS start_ts, max(ts) AS end_ts, step_seconds,
       count(*) FILTER (step <> step_seconds) AS n_irregular, n_irregular = 0 AS is_regular
FROM steps LEFT JOIN commonest USING (area_id)
GROUP BY area_id, step_seconds
