SELECT model_name, area_id, count(*) AS n, count(*) FILTER (actual_eur_mwh = 0) AS n_zero_actual,
       sqrt(avg(residual ** 2)) AS rmse, 100 * avg(abs(relative_error)) AS mape,
       sqrt(avg(relative_error ** 2)) AS rmspe,
       CASE WHEN count(DISTINCT actual_eur_mwh) > 1 THEN 1 - avg(residual ** 2) / var_pop(actual_eur_mwh) END AS r2,
       sqrt(var_pop(residual) * (1 + 1 / count(*))) AS forecast_se
FROM forecast_residuals
GROUP BY model_name, area_id
