-- uses: mapped
SELECT
    component_key,
    date_trunc('minute', event_ts) AS time_bucket,
    count(*) AS readings,
    avg(hertz) AS avg_speed_hz,
    avg(degrees_c) AS avg_temp_c,
    avg(velocity) AS avg_vibration_velocity,
    avg(acceleration) AS avg_vibration_acceleration,
    avg(peak_to_peak) AS avg_vibration_peak_to_peak,
    avg((status = 'ON')::INT) AS power_on_ratio
FROM mapped
GROUP BY ALL
