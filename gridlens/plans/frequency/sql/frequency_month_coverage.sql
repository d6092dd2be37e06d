WITH months AS (
    SELECT area_id,
           unnest(generate_series(date_trunc('month', min(ts)), max(ts), INTERVAL 1 MONTH)) AS month_start
    FROM kept_readings
    GROUP BY area_id
), filled AS (
    SELECT area_id, date_trunc('month', ts) AS month_start, count(DISTINCT time_bucket(INTERVAL 10 SECOND, ts)) AS n
    FROM kept_readings
    WHERE frequency_hz IS NOT NULL
    GROUP BY ALL
)
SELECT area_id, month_start, month_start + INTERVAL 1 MONTH - INTERVAL 1 SECOND AS month_end,
       day(last_day(month_start)) * 8640 AS expected_slots, coalesce(n, 0) AS filled_slots,
       filled_slots / expected_slots AS coverage
FROM months LEFT JOIN filled USING (area_id, month_start)
