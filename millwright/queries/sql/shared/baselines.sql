-- uses: health
SELECT
    component_key,
    avg(avg_speed_hz) AS mean_speed_hz,
    stddev_pop(avg_speed_hz) AS std_speed_hz,
    avg(avg_temp_c) AS mean_temp_c,
    stddev_pop(avg_temp_c) AS std_temp_c,
    avg(avg_vibration_velocity) AS mean_vibration_velocity,
    stddev_pop(avg_vibration_velocity) AS std_vibration_velocity
FROM health
GROUP BY ALL
