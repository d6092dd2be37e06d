-- The counted events with their charge, each folded from the vehicle's first event on.
WITH charged AS (
    SELECT *, list_reduce(list(power_kw * duration_h) OVER (PARTITION BY vehicle_id ORDER BY ts, event_id),
                          lambda charge, energy: least(greatest(charge + energy, 0), capacity), 0::DOUBLE) AS stored_kwh
    FROM counted_events
)
SELECT *, lag(stored_kwh, 1, 0) OVER (PARTITION BY vehicle_id ORDER BY ts, event_id) AS before_kwh,
       stored_kwh - before_kwh AS applied_kwh
FROM charged
