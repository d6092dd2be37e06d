-- Brute force, for checking only: the distance from every place to every station.
SELECT place_id, s.*,
       2 * 6371.0088 * asin(sqrt(least(1,
           sin(radians(s.latitude - p.latitude) / 2) ** 2
           + cos(radians(p.latitude)) * cos(radians(s.latitude)) * sin(radians(s.longitude - p.longitude) / 2) ** 2
       ))) AS distance_km
FROM mappable_places p JOIN mappable_stations s ON true
