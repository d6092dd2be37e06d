WITH forecasts AS (
    SELECT * FROM price_forecasts
    QUALIFY row_number() OVER (PARTITION BY model_name, area_id, ts ORDER BY forecast_id DESC) = 1
)
SELECT model_name, area_id, ts, predicted_eur_mwh, price AS actual_eur_mwh, predicted_eur_mwh - price AS residual,
       residual / nullif(price, 0) AS relative_error
FROM forecasts JOIN latest_quotes USING (area_id, ts)
WHERE isfinite(predicted_eur_mwh) AND price IS NOT NULL
