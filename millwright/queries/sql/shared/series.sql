-- uses: health
SELECT component_key, signal_name, time_bucket, minute_value
FROM health UNPIVOT (
    minute_value FOR signal_name IN (
        avg_speed_hz AS 'speed_hz',
        avg_temp_c AS 'temp_c',
        avg_vibration_velocity AS 'vibration_velocity'
    )
)
