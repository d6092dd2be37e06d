-- The standing prices that start on a quarter hour.
SELECT * FROM latest_quotes WHERE price IS NOT NULL AND ts = time_bucket(INTERVAL 15 MINUTE, ts)
