-- The latest report of each area and hour, with nulls for what is not finite.
SELECT area_id, ts,
       CASE WHEN isfinite(price_eur_mwh) THEN price_eur_mwh END AS price,
       CASE WHEN isfinite(load_mw) THEN load_mw END AS load,
       CASE WHEN isfinite(temp_c) THEN temp_c END AS temp
FROM market_hours
QUALIFY row_number() OVER (PARTITION BY area_id, ts ORDER BY report_id DESC) = 1
