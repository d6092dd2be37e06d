WITH ticks AS (
    SELECT area_id, unnest(generate_series(date_trunc('hour', min(ts)), max(ts), INTERVAL 1 HOUR)) AS tick_ts
    FROM posted_events
    GROUP BY area_id
), closings AS (
    SELECT vehicle_id, ts, arg_max(stored_kwh, event_id) AS stored_kwh FROM posted_events GROUP BY ALL
), charges AS (
    SELECT ticks.*, capacity, if(voltage IS NULL, NULL, capacity * rate) AS rating, coalesce(stored_kwh, 0) AS charge
    FROM ticks JOIN vehicle_specs USING (area_id)
    ASOF LEFT JOIN closings ON closings.vehicle_id = vehicle_specs.vehicle_id AND tick_ts > closings.ts
    WHERE capacity IS NOT NULL
)
SELECT area_id, tick_ts, count(*) AS n_vehicles,
       fsum(least(10, rating, capacity - charge)) AS absorb_kwh, fsum(least(15, rating, charge)) AS deliver_kwh
FROM charges
GROUP BY ALL
