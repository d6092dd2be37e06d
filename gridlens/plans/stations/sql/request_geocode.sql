WITH requests AS (SELECT DISTINCT * FROM search_requests)
SELECT request_id, place_id, latitude, longitude, count(place_id) OVER (PARTITION BY request_id) AS n_candidates
FROM requests LEFT JOIN mappable_places ON lower(trim(place_name, ' ')) = nullif(lower(trim(place_text, ' ')), '')
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY place_id) = 1
