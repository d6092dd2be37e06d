SELECT zoom::INT AS zoom,
       least(greatest(floor(2 ** zoom * (longitude + 180) / 360), 0), 2 ** zoom - 1)::INT AS tile_x,
       least(greatest(floor(2 ** zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2), 0), 2 ** zoom - 1)::INT
           AS tile_y,
       count(*) AS n_stations, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM mappable_stations, range(13) zooms(zoom)
GROUP BY ALL
