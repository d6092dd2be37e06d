SELECT area_id, count(*) FILTER (is_training) AS n_train, count(*) FILTER (NOT is_training) AS n_validation,
       low AS train_min, high AS train_max, count(*) FILTER (price < low OR price > high) AS n_outside
FROM scaled_prices
GROUP BY ALL
