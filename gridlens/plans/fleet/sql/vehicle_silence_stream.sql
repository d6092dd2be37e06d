WITH signs AS (
    SELECT *, max(received_at) OVER () AS clock
    FROM battery_snapshots
    WHERE received_at <= ts + INTERVAL 2 HOUR
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, ts ORDER BY snapshot_id DESC) = 1
)
SELECT vehicle_id, ts AS last_seen_ts, ts + INTERVAL 3 HOUR AS due_ts, area_id,
       CASE WHEN isfinite(gauge_kwh) THEN gauge_kwh END AS gauge_kwh
FROM signs
QUALIFY coalesce(lead(ts) OVER (PARTITION BY vehicle_id ORDER BY ts) > due_ts, true) AND clock > ts + INTERVAL 5 HOUR
