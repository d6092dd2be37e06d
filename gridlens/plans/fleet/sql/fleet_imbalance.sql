SELECT hours.area_id, tick_ts, stored_kwh, frequency_hz, stored_kwh - (frequency_hz - nominal_hz) AS imbalance_score,
       CASE WHEN round(imbalance_score, 6) > 0 THEN 10 WHEN imbalance_score IS NOT NULL THEN -15 END AS advised_kw
FROM fleet_energy_hourly hours
LEFT JOIN kept_readings r
    ON r.area_id = hours.area_id AND r.frequency_hz IS NOT NULL
   AND r.ts BETWEEN tick_ts - INTERVAL 60 SECOND AND tick_ts
WHERE n_events > 0
QUALIFY row_number() OVER (PARTITION BY hours.area_id, tick_ts ORDER BY r.ts DESC) = 1
