SELECT vehicle_id, capacity * 1000 / (10000 * share) AS charge_h, capacity * 1000 / (15000 * share) AS discharge_h,
       capacity * 1000 / (max_power_w * share) AS rated_h
FROM vehicle_specs JOIN vehicle_ratings USING (vehicle_id)
