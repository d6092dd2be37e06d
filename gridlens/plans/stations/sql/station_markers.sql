SELECT station_id, latitude, longitude, label FROM mappable_stations WHERE is_us
