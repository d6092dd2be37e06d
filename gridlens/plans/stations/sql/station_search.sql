SELECT request_id, nearness, place_id, station_id, distance_km, s.latitude, s.longitude, label
FROM request_geocode JOIN nearest_us_stations s USING (place_id)
