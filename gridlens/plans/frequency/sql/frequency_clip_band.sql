SELECT area_id, ts,
       CASE WHEN frequency_hz IS NOT NULL
            THEN least(greatest(frequency_hz, nominal_hz - 0.2), nominal_hz + 0.2) END AS clipped_hz,
       frequency_hz NOT BETWEEN nominal_hz - 0.2 AND nominal_hz + 0.2 AS out_of_band
FROM kept_readings
