SELECT area_id, count(price) AS n, avg(price) AS mean_price, stddev_samp(price) AS std_price, min(price) AS min_price,
       quantile_cont(price, 0.25) AS q1_price, quantile_cont(price, 0.5) AS median_price,
       quantile_cont(price, 0.75) AS q3_price, max(price) AS max_price
FROM latest_quotes
GROUP BY area_id
