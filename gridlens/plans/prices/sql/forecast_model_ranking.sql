WITH scores AS (
    SELECT area_id, horizon_steps, model_name, count(*) AS n, sqrt(avg(residual ** 2)) AS rmse
    FROM forecast_residuals, (VALUES (291), (2910)) horizons(horizon_steps)
    WHERE epoch_us(ts) - epoch_us(TIMESTAMPTZ '2022-08-31 00:00:00+00') BETWEEN 1 AND horizon_steps * 9e8
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY area_id, horizon_steps ORDER BY round(rmse, 6), model_name)::INT AS standing
FROM scores
