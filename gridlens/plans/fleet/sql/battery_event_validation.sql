SELECT event_id, vehicle_id,
       CASE WHEN ts IS NULL THEN 'no_time'
            WHEN isfinite(power_kw) IS NOT TRUE THEN 'bad_power'
            WHEN (isfinite(duration_h) AND duration_h >= 0) IS NOT TRUE THEN 'bad_duration'
            WHEN supply IS NULL THEN 'unknown_vehicle'
            WHEN capacity IS NULL THEN 'bad_capacity' END AS reason,
       count(*) AS n_copies
FROM battery_events LEFT JOIN vehicle_specs USING (vehicle_id)
WHERE reason IS NOT NULL
GROUP BY ALL
