WITH located AS (
    SELECT DISTINCT event_id, area_id, ts FROM battery_events LEFT JOIN vehicles USING (vehicle_id)
), readings AS (
    SELECT * FROM kept_readings WHERE frequency_hz IS NOT NULL
)
SELECT event_id, e.area_id,
       CASE WHEN r.ts >= e.ts - INTERVAL 60 SECOND THEN r.ts END AS reading_ts,
       CASE WHEN r.ts >= e.ts - INTERVAL 60 SECOND THEN r.frequency_hz END AS frequency_hz
FROM located e ASOF LEFT JOIN readings r ON e.area_id = r.area_id AND e.ts >= r.ts
