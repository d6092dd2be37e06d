-- The standing prices with their side of the cutoff and their area's training bounds.
SELECT area_id, ts, price, ts <= TIMESTAMPTZ '2022-08-31 00:00:00+00' AS is_training,
       min(price) FILTER (is_training) OVER (PARTITION BY area_id) AS low,
       max(price) FILTER (is_training) OVER (PARTITION BY area_id) AS high,
       if(low = high, 1, high - low) AS width,
       (price - low) / width AS scaled
FROM latest_quotes
WHERE price IS NOT NULL
