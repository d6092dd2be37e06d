-- The latest quote of each area and time, with a null price where it has none.
SELECT area_id, ts, CASE WHEN isfinite(price_eur_mwh) THEN price_eur_mwh END AS price
FROM spot_prices
QUALIFY row_number() OVER (PARTITION BY area_id, ts ORDER BY quote_id DESC) = 1
