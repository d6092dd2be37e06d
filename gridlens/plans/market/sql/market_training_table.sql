SELECT area_id, ts, if(row_number() OVER (PARTITION BY area_id ORDER BY ts DESC) <= 24, 'test', 'train') AS split,
       price_eur_mwh AS target, hour_of_day, COLUMNS('_lag')
FROM market_lag_features
WHERE COLUMNS(*) IS NOT NULL
