SELECT place_id, row_number() OVER (PARTITION BY place_id ORDER BY distance_km, station_id)::INT AS nearness,
       station_id, distance_km
FROM station_distances
WHERE distance_km <= 50
QUALIFY nearness <= 10
