WITH reaching AS (
    SELECT area_id, ts + k * INTERVAL 15 MINUTE AS ts, k, scaled AS earlier FROM scaled_prices, range(1, 21) steps(k)
)
SELECT area_id, ts, list(earlier ORDER BY k DESC) AS history, scaled AS target, (month(ts) - 1) / 11 AS month_scaled,
       week(ts)::INT AS iso_week, if(is_training, 'train', 'validation') AS split
FROM scaled_prices JOIN reaching USING (area_id, ts)
WHERE scaled IS NOT NULL
GROUP BY ALL
HAVING count(*) = 20
