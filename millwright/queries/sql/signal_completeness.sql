-- uses: health
SELECT
    component_key,
    time_bucket::DATE AS event_day,
    count(*) AS active_minutes,
    count(avg_speed_hz) AS speed_minutes,
    count(avg_temp_c) AS temp_minutes,
    count(avg_vibration_velocity) AS vibration_minutes,
    count(power_on_ratio) AS power_minutes,
    count(avg_speed_hz + avg_temp_c + avg_vibration_velocity) AS complete_minutes,
    complete_minutes / active_minutes AS complete_share
FROM health
GROUP BY component_key, event_day
