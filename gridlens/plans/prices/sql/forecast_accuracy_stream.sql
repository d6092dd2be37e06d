SELECT model_name, area_id, ts::DATE AS forecast_date, count(*) AS n, avg(residual) AS bias,
       sqrt(avg(residual ** 2)) AS rmse
FROM forecast_residuals
GROUP BY ALL
