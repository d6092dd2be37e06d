WITH supplied AS (
    SELECT *, CASE supply WHEN 'ac1' THEN voltage / sqrt(2)
                          WHEN 'ac3' THEN voltage * sqrt(3) / sqrt(2) ELSE voltage END AS volts
    FROM vehicle_specs
)
SELECT vehicle_id, supply, capacity * 1000 / volts * rate AS max_current_a, max_current_a * volts AS max_power_w
FROM supplied
