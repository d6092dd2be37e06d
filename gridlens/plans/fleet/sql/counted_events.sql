-- The distinct events that a ledger can use.
SELECT DISTINCT event_id, vehicle_id, area_id, ts, received_at, power_kw, duration_h, capacity, share
FROM battery_events JOIN vehicle_specs USING (vehicle_id)
WHERE ts IS NOT NULL AND isfinite(power_kw) AND isfinite(duration_h) AND duration_h >= 0 AND capacity IS NOT NULL
