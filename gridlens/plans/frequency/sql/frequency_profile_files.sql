SELECT file_id, area_id, count(x) AS n, avg(x) AS mean_hz, stddev_samp(x) AS std_hz, min(x) AS min_hz,
       quantile_cont(x, 0.25) AS q1_hz, quantile_cont(x, 0.5) AS median_hz, quantile_cont(x, 0.75) AS q3_hz,
       max(x) AS max_hz, period IS NOT NULL AS is_seasonal, coalesce(period, 0) AS period_steps
FROM landing_files LEFT JOIN file_series USING (file_id) LEFT JOIN file_periods USING (file_id)
WHERE file_kind = 'frequency_csv'
GROUP BY file_id, area_id, period
