SELECT e.area_id, e.ts::DATE AS event_date,
       sum(greatest(applied_kwh, 0)) AS charged_kwh, sum(greatest(-applied_kwh, 0)) AS discharged_kwh,
       coalesce(sum(applied_kwh * price / 1000), 0) AS net_cost_eur, count(*) - count(price) AS n_unpriced
FROM posted_events e LEFT JOIN latest_quotes q ON q.area_id = e.area_id AND q.ts = time_bucket(INTERVAL 15 MINUTE, e.ts)
WHERE e.area_id IS NOT NULL
GROUP BY ALL
