-- uses: checked, registry
SELECT
    feed, uid, sensor_id, event_ts,
    struct_pack(acceleration, velocity, peak_to_peak, hertz, degrees, unit, status) AS measurements
FROM checked
WHERE _is_valid
UNION ALL BY NAME
SELECT feed, uid, sensor_id, path, installation_date, name FROM registry
