SELECT area_id, file_name, count(*) AS n, count(*) FILTER (was_filled) AS n_filled,
       avg(x) AS mean_hz, stddev_samp(x) AS std_hz, min(x) AS min_hz, max(x) AS max_hz,
       period IS NOT NULL AS is_seasonal, coalesce(period, 0) AS period_steps
FROM raw_deliveries JOIN file_series USING (file_id) LEFT JOIN file_periods USING (file_id)
GROUP BY area_id, file_name, period
