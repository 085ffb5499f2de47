-- uses: baselines
SELECT * REPLACE (
    if(std_speed_hz < 1e-9, 0, std_speed_hz) AS std_speed_hz,
    if(std_temp_c < 1e-9, 0, std_temp_c) AS std_temp_c,
    if(std_vibration_velocity < 1e-9, 0, std_vibration_velocity) AS std_vibration_velocity
)
FROM baselines
