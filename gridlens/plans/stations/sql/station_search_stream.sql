SELECT request_id, place_id,
       CASE WHEN place_id IS NULL THEN status WHEN count(station_id) = 0 THEN 'no_stations' ELSE 'ok' END AS status,
       coalesce(list(station_id ORDER BY nearness) FILTER (station_id IS NOT NULL), []) AS station_ids
FROM request_status LEFT JOIN nearest_us_stations USING (place_id)
GROUP BY request_id, place_id, status
