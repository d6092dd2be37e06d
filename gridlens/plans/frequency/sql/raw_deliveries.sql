-- The standing delivery of each area and raw file name.
SELECT area_id, file_name, max(file_id) AS file_id, count(*) AS n_deliveries
FROM landing_files
WHERE file_kind = 'frequency_raw' AND area_id IS NOT NULL
GROUP BY ALL
