WITH slots AS (
    SELECT area_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM latest_reports
    WHERE ts = date_trunc('hour', ts)
    GROUP BY area_id
)
SELECT area_id, ts, reports.ts IS NOT NULL AS was_reported, price AS price_eur_mwh,
       lag(price, 1) OVER w AS price_lag1, lag(load, 1) OVER w AS load_lag1, lag(temp, 1) OVER w AS temp_lag1,
       lag(price, 2) OVER w AS price_lag2, lag(load, 2) OVER w AS load_lag2, lag(temp, 2) OVER w AS temp_lag2,
       lag(price, 3) OVER w AS price_lag3, lag(load, 3) OVER w AS load_lag3, lag(temp, 3) OVER w AS temp_lag3,
       lag(price, 24) OVER w AS price_lag24, lag(load, 24) OVER w AS load_lag24, lag(temp, 24) OVER w AS temp_lag24
FROM slots LEFT JOIN latest_reports reports USING (area_id, ts)
WINDOW w AS (PARTITION BY area_id ORDER BY ts)
