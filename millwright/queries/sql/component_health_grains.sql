-- uses: facts
SELECT
    grain, component_key,
    time_bucket(to_minutes(width), event_ts) AS time_bucket,
    count(*) AS fact_rows,
    avg(value_double) FILTER (measurement = 'speed_hz') AS avg_speed_hz,
    avg(value_double) FILTER (measurement = 'temp_c') AS avg_temp_c,
    avg(value_double) FILTER (measurement = 'vibration_velocity') AS avg_vibration_velocity,
    avg(value_double) FILTER (measurement = 'vibration_acceleration') AS avg_vibration_acceleration,
    avg(value_double) FILTER (measurement = 'vibration_peak_to_peak') AS avg_vibration_peak_to_peak,
    avg((value_string = 'ON')::INT) AS power_on_ratio
FROM facts, (VALUES ('5m', 5), ('1h', 60), ('1d', 1440)) AS grains (grain, width)
GROUP BY ALL
