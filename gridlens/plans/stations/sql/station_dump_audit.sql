SELECT file_id, verdict, count(position) AS n_entries,
       count(*) FILTER (abs(latitude) <= 90 AND abs(longitude) <= 180) AS n_mappable
FROM station_responses LEFT JOIN station_dump_read USING (file_id)
GROUP BY ALL
