SELECT vehicle_id, ts::DATE AS event_date, count(*) AS n_events,
       first(before_kwh ORDER BY ts, event_id) AS opening_kwh, last(stored_kwh ORDER BY ts, event_id) AS closing_kwh,
       sum(greatest(applied_kwh, 0)) AS charged_kwh, sum(greatest(-applied_kwh, 0)) AS discharged_kwh
FROM posted_events
GROUP BY ALL
