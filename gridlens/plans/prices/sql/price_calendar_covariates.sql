WITH slots AS (
    SELECT area_id, unnest(generate_series(min(ts), max(ts) + 291 * INTERVAL 15 MINUTE, INTERVAL 15 MINUTE)) AS ts
    FROM grid_prices
    GROUP BY area_id
)
SELECT area_id, ts,
       coalesce((month(ts) - min(month(ts)) OVER w) / nullif(max(month(ts)) OVER w - min(month(ts)) OVER w, 0), 0)
           AS month_scaled,
       list_transform(range(1, 54), lambda number: (number = week(ts))::DOUBLE) AS week_onehot,
       price AS price_eur_mwh,
       if(ts <= TIMESTAMPTZ '2022-08-31 00:00:00+00', 'train', 'validation') AS split
FROM slots LEFT JOIN grid_prices USING (area_id, ts)
WINDOW w AS (PARTITION BY area_id)
