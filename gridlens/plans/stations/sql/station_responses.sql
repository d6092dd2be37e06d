-- Each saved response's verdict, and its document if that is a JSON array.
WITH parsed AS (
    SELECT file_id, http_status, try(decode(file_bytes)::JSON) AS document
    FROM landing_files
    WHERE file_kind = 'station_json'
)
SELECT file_id, document,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN json_type(document) IS DISTINCT FROM 'ARRAY' THEN 'corrupt'
            WHEN json_array_length(document) = 0 THEN 'empty' ELSE 'ok' END AS verdict
FROM parsed
