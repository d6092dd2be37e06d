SELECT place_id, count(*) FILTER (distance_km <= 10) AS n_in_reach,
       arg_min(station_id, (distance_km, station_id)) AS nearest_station_id, min(distance_km) AS nearest_km
FROM mappable_places LEFT JOIN station_distances USING (place_id)
GROUP BY place_id
