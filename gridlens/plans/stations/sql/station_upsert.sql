WITH winners AS (
    SELECT * EXCLUDE (file_id, position)
    FROM station_dump_read
    WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY file_id DESC, position DESC) = 1
)
SELECT *, if(station_id IN (SELECT station_id FROM stations), 'replaced', 'inserted') AS outcome FROM winners
UNION ALL
SELECT station_id, country_code, address_info.*, 'kept' FROM stations ANTI JOIN winners USING (station_id)
