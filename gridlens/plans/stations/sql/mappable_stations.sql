-- The registered stations that have a valid position.
SELECT station_id, upper(trim(country_code, ' ')) = 'US' AS is_us,
       address_info.latitude AS latitude, address_info.longitude AS longitude,
       concat_ws(chr(10), address_info.title, address_info.address_line1) AS label
FROM stations
WHERE abs(address_info.latitude) <= 90 AND abs(address_info.longitude) <= 180
