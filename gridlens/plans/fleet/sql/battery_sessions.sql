WITH flagged AS (
    SELECT *, sign(power_kw) IS DISTINCT FROM
              lag(sign(power_kw)) OVER (PARTITION BY vehicle_id ORDER BY ts, event_id) AS opens
    FROM counted_events
    WHERE power_kw <> 0 AND duration_h > 0
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY vehicle_id ORDER BY ts, event_id) AS session_no FROM flagged
)
SELECT vehicle_id, session_no, if(min(power_kw) > 0, 'charge', 'discharge') AS direction, min(ts) AS start_ts,
       count(*) AS n_events, sum(duration_h) AS active_h, sum(abs(power_kw) * duration_h) AS energy_kwh,
       capacity / (energy_kwh / active_h * share) AS full_cycle_h
FROM numbered
GROUP BY vehicle_id, session_no, capacity, share
