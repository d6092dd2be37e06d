-- Autocorrelation and band of each area's regular series at every lag, summed directly.
WITH series AS (
    SELECT area_id, count(*) AS n, count(DISTINCT price_eur_mwh) FILTER (NOT was_filled) > 1 AS varies,
           list_transform(list(price_eur_mwh ORDER BY ts), lambda v: v - avg(price_eur_mwh)) AS xs
    FROM price_regular_grid
    GROUP BY area_id
), lags AS (
    SELECT area_id, n, varies, unnest(range(n)) AS k,
           unnest(list_transform(range(n), lambda j: list_dot_product(xs[1:n - j], xs[j + 1:n]))) AS product
    FROM series
), correlations AS (
    SELECT *, CASE WHEN varies THEN product / first(product) OVER (PARTITION BY area_id ORDER BY k) END AS r FROM lags
)
SELECT area_id, n, k, r,
       CASE WHEN NOT varies THEN NULL WHEN k = 0 THEN 0
            ELSE 1.96 * sqrt((1 + 2 * coalesce(sum(r * r) FILTER (k > 0) OVER earlier, 0)) / n) END AS band
FROM correlations
WINDOW earlier AS (PARTITION BY area_id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
