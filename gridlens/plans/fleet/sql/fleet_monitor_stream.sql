WITH gauges AS (
    SELECT area_id, date_trunc('hour', ts) AS tick_ts, vehicle_id, first(gauge_kwh ORDER BY ts, snapshot_id) AS gauge
    FROM battery_snapshots
    WHERE isfinite(gauge_kwh) AND received_at <= ts + INTERVAL 2 HOUR
    GROUP BY ALL
), deviations AS (
    SELECT area_id, date_trunc('hour', ts) AS tick_ts, avg(frequency_hz - nominal_hz) AS deviation_hz
    FROM timely_readings
    GROUP BY ALL
)
SELECT area_id, tick_ts, count(*) AS n_vehicles, sum(gauge) AS stored_kwh, deviation_hz,
       stored_kwh - deviation_hz AS imbalance_score,
       CASE WHEN round(imbalance_score, 6) > 0 THEN 10 WHEN imbalance_score IS NOT NULL THEN -15 END AS advised_kw
FROM gauges LEFT JOIN deviations USING (area_id, tick_ts)
GROUP BY area_id, tick_ts, deviation_hz
