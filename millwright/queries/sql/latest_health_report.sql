-- uses: health
SELECT
    (row_number() OVER (ORDER BY time_bucket DESC, component_key))::INT AS place,
    component_key, time_bucket, uns_machine, uns_component,
    avg_speed_hz, avg_temp_c, avg_vibration_velocity
FROM health
QUALIFY place <= 50
