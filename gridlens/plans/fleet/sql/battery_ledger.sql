SELECT event_id, vehicle_id, ts, stored_kwh, applied_kwh FROM posted_events
