-- The seasonal period of the files that have one, with every lag summed directly.
WITH series AS (
    SELECT file_id, count(*) AS n, list_transform(list(x ORDER BY seq), lambda v: v - avg(x)) AS xs
    FROM file_series
    GROUP BY file_id
    HAVING min(x) < max(x)
), lags AS (
    SELECT file_id, n, unnest(range(n)) AS k,
           unnest(list_transform(range(n), lambda j: list_dot_product(xs[1:n - j], xs[j + 1:n]))) AS product
    FROM series
), correlations AS (
    SELECT *, product / first(product) OVER (PARTITION BY file_id ORDER BY k) AS r FROM lags
), peaks AS (
    SELECT file_id, k
    FROM correlations
    WINDOW w AS (PARTITION BY file_id ORDER BY k)
    QUALIFY r > lag(r) OVER w AND r > lead(r) OVER w
        AND r > 1.96 * sqrt((1 + 2 * greatest(sum(r * r) OVER w - r * r - 1, 0)) / n)
)
SELECT file_id, min(k) AS period FROM peaks GROUP BY file_id
