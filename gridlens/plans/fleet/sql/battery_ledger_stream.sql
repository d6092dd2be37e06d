WITH charged AS (
    SELECT event_id, vehicle_id, ts,
           list_reduce(list(power_kw * duration_h) OVER (PARTITION BY vehicle_id ORDER BY ts, event_id),
                       lambda charge, energy: least(greatest(charge + energy, 0), capacity), 0::DOUBLE) AS stored_kwh
    FROM counted_events
    WHERE received_at <= ts + INTERVAL 2 HOUR
)
SELECT *, stored_kwh - lag(stored_kwh, 1, 0) OVER (PARTITION BY vehicle_id ORDER BY ts, event_id) AS applied_kwh
FROM charged
