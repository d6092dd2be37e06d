SELECT area_id, ts, if(changes.file_id IS NULL, history.price, changes.price_eur_mwh) AS price_eur_mwh,
       CASE WHEN history.ts IS NULL THEN 'inserted'
            WHEN changes.file_id IS NOT NULL AND changes.price_eur_mwh IS DISTINCT FROM history.price THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM latest_quotes history FULL JOIN price_ingest_files changes USING (area_id, ts)
