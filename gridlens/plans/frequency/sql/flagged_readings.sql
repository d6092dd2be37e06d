-- Each usable reading in mHz with its rolling medians, and its spike and its step where these are odd.
WITH series AS (
    SELECT area_id, ts, (frequency_hz - nominal_hz) * 1000 AS x FROM kept_readings WHERE frequency_hz IS NOT NULL
), measured AS (
    SELECT *, row_number() OVER in_order AS place, lag(x) OVER in_order AS x_before,
           median(x) OVER around AS level, mad(x) OVER around AS spike_spread,
           median(x) OVER earlier AS level_before, median(x) OVER later AS level_after,
           count(*) OVER earlier = 30 AND count(*) OVER later = 30 AS is_complete,
           greatest(mad(x) OVER earlier, mad(x) OVER later) AS step_spread
    FROM series
    WINDOW in_order AS (PARTITION BY area_id ORDER BY ts),
           around AS (PARTITION BY area_id ORDER BY ts ROWS BETWEEN 30 PRECEDING AND 30 FOLLOWING),
           earlier AS (PARTITION BY area_id ORDER BY ts ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY area_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING)
)
SELECT *, if(abs(x - level) > 7.413 * greatest(spike_spread, 1), x - level, NULL) AS spike,
       if(is_complete AND abs(level_after - level_before) > 7.413 * greatest(step_spread, 1),
          level_after - level_before, NULL) AS step
FROM measured
