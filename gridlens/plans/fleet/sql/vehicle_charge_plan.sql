WITH forecasts AS (
    SELECT *, (epoch_us(ts) - epoch_us(TIMESTAMPTZ '2022-08-31 00:00:00+00')) / 900e6 AS steps
    FROM price_forecasts
    QUALIFY row_number() OVER (PARTITION BY model_name, area_id, ts ORDER BY forecast_id DESC) = 1
), slots AS (
    SELECT model_name, area_id, predicted_eur_mwh AS foretold, coalesce(price, predicted_eur_mwh) AS paid,
           row_number() OVER (PARTITION BY model_name, area_id ORDER BY predicted_eur_mwh, ts) - 1 AS cheaper,
           row_number() OVER (PARTITION BY model_name, area_id ORDER BY ts) - 1 AS earlier
    FROM forecasts LEFT JOIN latest_quotes USING (area_id, ts)
    WHERE isfinite(predicted_eur_mwh) AND steps BETWEEN 1 AND 291 AND steps = floor(steps)
), draws AS (
    SELECT *, least(greatest(capacity / share - 2.5 * cheaper, 0), 2.5) AS planned,
           least(greatest(capacity / share - 2.5 * earlier, 0), 2.5) AS at_once
    FROM vehicle_specs JOIN slots USING (area_id)
    WHERE capacity IS NOT NULL AND share IS NOT NULL
)
SELECT vehicle_id, model_name, sum(planned) AS drawn_kwh, sum(planned * foretold / 1000) AS planned_cost_eur,
       sum(planned * paid / 1000) AS actual_cost_eur, sum(at_once * paid / 1000) AS at_once_cost_eur
FROM draws
GROUP BY ALL
