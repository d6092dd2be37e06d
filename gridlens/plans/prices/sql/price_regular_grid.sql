WITH slots AS (
    SELECT area_id, avg(price) AS mean, unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE)) AS ts
    FROM grid_prices
    GROUP BY area_id
)
SELECT area_id, ts, coalesce(price, mean) AS price_eur_mwh, price IS NULL AS was_filled
FROM slots LEFT JOIN grid_prices USING (area_id, ts)
