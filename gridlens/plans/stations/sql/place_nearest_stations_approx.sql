SELECT place_id, nearness, station_id, distance_km FROM nearest_us_stations
