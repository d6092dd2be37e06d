WITH ticks AS (
    SELECT area_id, unnest(generate_series(date_trunc('hour', min(ts)), max(ts), INTERVAL 1 HOUR)) AS tick_ts
    FROM posted_events
    WHERE area_id IS NOT NULL
    GROUP BY area_id
), changes AS (
    SELECT area_id, date_trunc('hour', ts) AS tick_ts, count(*) AS n, fsum(applied_kwh) AS net
    FROM posted_events
    GROUP BY ALL
)
SELECT area_id, tick_ts,
       coalesce(sum(net) OVER earlier, 0) AS stored_kwh,
       coalesce(n, 0) AS n_events, coalesce(net, 0) AS net_kwh
FROM ticks LEFT JOIN changes USING (area_id, tick_ts)
WINDOW earlier AS (PARTITION BY area_id ORDER BY tick_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
