WITH trended AS (
    SELECT area_id, ts, price, hour(ts) * 4 + minute(ts) // 15 AS quarter,
           avg(price) OVER (PARTITION BY area_id ORDER BY epoch_us(ts)
                            RANGE BETWEEN 302400000000 PRECEDING AND 302399999999 FOLLOWING) AS trend,
           max(epoch_us(ts)) OVER (PARTITION BY area_id) - min(epoch_us(ts)) OVER (PARTITION BY area_id) AS span
    FROM latest_quotes
    WHERE price IS NOT NULL
), by_day AS (
    SELECT *, if(span >= 2 * 86400e6, avg(price - trend) OVER (PARTITION BY area_id, quarter), 0) AS daily
    FROM trended
), by_week AS (
    SELECT *, if(span >= 14 * 86400e6,
                 avg(price - trend - daily) OVER (PARTITION BY area_id, quarter, weekday(ts)), 0) AS weekly
    FROM by_day
)
SELECT area_id, ts, price AS price_eur_mwh, trend, daily, weekly, price - trend - daily - weekly AS remainder
FROM by_week
