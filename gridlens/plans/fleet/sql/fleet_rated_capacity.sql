SELECT area_id, supply, count(*) AS n_vehicles, count(max_power_w) AS n_rated,
       coalesce(sum(capacity) FILTER (max_power_w IS NOT NULL), 0) AS total_capacity_kwh,
       coalesce(sum(max_power_w), 0) AS total_power_w, coalesce(sum(max_current_a), 0) AS total_current_a
FROM vehicle_specs JOIN vehicle_ratings USING (vehicle_id, supply)
WHERE area_id IS NOT NULL
GROUP BY ALL
