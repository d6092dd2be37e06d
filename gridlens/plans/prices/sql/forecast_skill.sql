WITH baselines AS (
    SELECT area_id, arg_max(price, ts) AS baseline FROM scaled_prices WHERE is_training GROUP BY area_id
)
SELECT model_name, area_id, ts::DATE AS forecast_date, count(*) AS n, sqrt(avg(residual ** 2)) AS model_rmse,
       sqrt(avg((baseline - actual_eur_mwh) ** 2)) AS baseline_rmse, 1 - model_rmse / nullif(baseline_rmse, 0) AS skill
FROM forecast_residuals JOIN baselines USING (area_id)
WHERE ts > TIMESTAMPTZ '2022-08-31 00:00:00+00'
GROUP BY model_name, area_id, forecast_date
