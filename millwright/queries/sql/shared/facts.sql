-- uses: mapped
SELECT
    feed, installation_date, event_ts, component_key, sensor_id, measurement,
    CASE measurement
        WHEN 'speed_hz' THEN hertz
        WHEN 'temp_c' THEN degrees_c
        WHEN 'vibration_acceleration' THEN acceleration
        WHEN 'vibration_velocity' THEN velocity
        WHEN 'vibration_peak_to_peak' THEN peak_to_peak
    END AS value_double,
    status AS value_string, measures.unit, _ingest_date, _source_file
FROM mapped
JOIN (
    VALUES
        ('power', 'power_state', NULL),
        ('speed', 'speed_hz', 'Hz'),
        ('temp', 'temp_c', 'C'),
        ('vibration', 'vibration_acceleration', 'm/s^2'),
        ('vibration', 'vibration_velocity', 'mm/s'),
        ('vibration', 'vibration_peak_to_peak', 'mm')
) AS measures (kind, measurement, unit) USING (kind)
