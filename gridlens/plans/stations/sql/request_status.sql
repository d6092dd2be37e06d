WITH requests AS (SELECT DISTINCT * FROM search_requests)
SELECT request_id, place_id, (count(*) FILTER (distance_km <= 50))::INT AS n_results,
       CASE WHEN coalesce(trim(place_text, ' '), '') = '' THEN 'empty' WHEN place_id IS NULL THEN 'not_found'
            WHEN n_results = 0 THEN 'no_stations' ELSE 'ok' END AS status
FROM requests JOIN request_geocode USING (request_id) LEFT JOIN nearest_us_stations USING (place_id)
GROUP BY request_id, place_id, place_text
