WITH lags AS (
    SELECT *, r > lag(r) OVER w AND r > lead(r) OVER w AND r > band AS is_peak
    FROM price_correlogram
    WINDOW w AS (PARTITION BY area_id ORDER BY k)
), periods AS (
    SELECT area_id, n, coalesce(min(k) FILTER (is_peak), 0) AS period_steps FROM lags GROUP BY ALL
)
SELECT area_id, n, period_steps > 0 AS is_seasonal, period_steps, 900 * period_steps AS period_seconds FROM periods
