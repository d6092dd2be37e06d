WITH minutes AS (
    SELECT area_id, floor(epoch(ts) / 60)::BIGINT AS t, avg((frequency_hz - nominal_hz) * 1000) AS x
    FROM kept_readings
    WHERE frequency_hz IS NOT NULL
    GROUP BY ALL
), centred AS (
    SELECT area_id, t, x - avg(x) OVER (PARTITION BY area_id) AS x FROM minutes
), reaching AS (
    SELECT area_id, x, t + k AS t, k FROM centred, range(501) lags(k)
), sums AS (
    SELECT area_id, k, count(*) AS n_pairs, sum(reaching.x * centred.x) AS product
    FROM reaching JOIN centred USING (area_id, t)
    GROUP BY ALL
)
SELECT area_id, k::INT AS lag_minutes, n_pairs,
       CASE WHEN first(product) OVER w >= 1e-9 THEN product / first(product) OVER w END AS autocorrelation
FROM sums
WINDOW w AS (PARTITION BY area_id ORDER BY k)
