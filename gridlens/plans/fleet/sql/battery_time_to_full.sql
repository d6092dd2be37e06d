WITH final AS (
    SELECT vehicle_id, max(ts) AS last_ts, last(stored_kwh ORDER BY ts, event_id) AS charge
    FROM posted_events
    GROUP BY vehicle_id
)
SELECT vehicle_id, last_ts, coalesce(charge, 0) AS stored_kwh, stored_kwh / capacity AS state_of_charge,
       (capacity - stored_kwh) / (10 * share) AS to_full_h, stored_kwh / (15 * share) AS to_empty_h
FROM vehicle_specs LEFT JOIN final USING (vehicle_id)
WHERE capacity IS NOT NULL
