SELECT request_id,
       least(greatest(floor(4096 * (longitude + 180) / 360), 0), 4095)::INT AS tile_x,
       least(greatest(floor(2048 * (1 - asinh(tan(radians(latitude))) / pi())), 0), 4095)::INT AS tile_y,
       count(*)::INT AS n_markers, list(station_id ORDER BY station_id) AS station_ids,
       avg(latitude) AS latitude, avg(longitude) AS longitude
FROM station_search
GROUP BY ALL
