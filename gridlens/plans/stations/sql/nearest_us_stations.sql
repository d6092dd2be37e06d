-- Each place's ten nearest US stations, however far.
SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY distance_km, station_id)::INT AS nearness
FROM station_distances
WHERE is_us
QUALIFY nearness <= 10
