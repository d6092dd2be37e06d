-- The register with nulls for whatever is out of range.
SELECT vehicle_id, area_id, CASE WHEN is_1phase THEN 'ac1' WHEN is_3phase THEN 'ac3' ELSE 'dc' END AS supply,
       CASE WHEN isfinite(capacity_kwh) AND capacity_kwh > 0 THEN capacity_kwh END AS capacity,
       CASE WHEN isfinite(voltage_v) AND voltage_v > 0 THEN voltage_v END AS voltage,
       CASE WHEN isfinite(c_rate) AND c_rate > 0 THEN c_rate END AS rate,
       CASE WHEN efficiency IS NULL THEN 0.8 WHEN efficiency > 0 AND efficiency <= 1 THEN efficiency END AS share
FROM vehicles
