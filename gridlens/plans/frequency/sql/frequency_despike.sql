SELECT area_id, ts, if(spike IS NULL, x, level) AS deviation_mhz, spike IS NOT NULL AS was_spike FROM flagged_readings
