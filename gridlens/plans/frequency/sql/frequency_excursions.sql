WITH sided AS (
    SELECT *, CASE WHEN frequency_hz < nominal_hz - 0.2 THEN 'low'
                   WHEN frequency_hz > nominal_hz + 0.2 THEN 'high' ELSE 'inside' END AS side
    FROM kept_readings
    WHERE frequency_hz IS NOT NULL
), flagged AS (
    SELECT *, coalesce(side <> lag(side) OVER w OR ts > lag(ts) OVER w + INTERVAL 10 SECOND, true) AS opens
    FROM sided
    WINDOW w AS (PARTITION BY area_id ORDER BY ts)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY area_id ORDER BY ts) AS episode FROM flagged
)
SELECT area_id, min(ts) AS start_ts, max(ts) AS end_ts, side, count(*) AS n_readings,
       if(side = 'low', min(frequency_hz), max(frequency_hz)) AS peak_hz
FROM numbered
WHERE side <> 'inside'
GROUP BY area_id, episode, side
