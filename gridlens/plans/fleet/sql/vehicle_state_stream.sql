SELECT vehicle_id, snapshot_id, ts, s.area_id, gauge_kwh, gauge_kwh / capacity AS state_of_charge
FROM battery_snapshots s LEFT JOIN vehicle_specs USING (vehicle_id)
WHERE isfinite(gauge_kwh)
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY ts DESC, snapshot_id DESC) = 1
