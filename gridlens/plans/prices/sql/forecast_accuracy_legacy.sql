WITH pairs AS (
    SELECT model_name, area_id, (predicted_eur_mwh - low) / width AS p, scaled AS a, p - a AS e
    FROM forecast_residuals JOIN scaled_prices USING (area_id, ts)
    WHERE scaled IS NOT NULL
)
SELECT model_name, area_id, count(*) AS n, sqrt(avg(e ** 2)) AS rmse, 100 * avg(abs(e / nullif(p, 0))) AS mape,
       sqrt(avg((e / nullif(a, 0)) ** 2)) AS rmspe,
       CASE WHEN count(DISTINCT p) > 1 THEN avg(e ** 2) / var_pop(p) - 1 END AS negated_r2,
       sqrt(stddev_pop(e) + var_pop(e) / count(*)) AS forecast_se
FROM pairs
GROUP BY model_name, area_id
