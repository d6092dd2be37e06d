WITH sized AS (
    SELECT area_id, ts, place, 'spike' AS kind, spike AS size FROM flagged_readings
    UNION ALL
    SELECT area_id, ts, place, 'step', step FROM flagged_readings
), flagged AS (
    SELECT *, place - row_number() OVER (PARTITION BY area_id, kind, size > 0 ORDER BY ts) AS island
    FROM sized
    WHERE size IS NOT NULL
)
SELECT area_id, kind, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_readings,
       arg_max(size, abs(size)) AS size_mhz
FROM flagged
GROUP BY area_id, kind, size > 0, island
