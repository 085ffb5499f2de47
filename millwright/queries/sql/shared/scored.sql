-- uses: health, stats
SELECT
    * EXCLUDE (t, v),
    if(abs(t) <= 1e-9, 0, t) AS z_temp,
    if(abs(v) <= 1e-9, 0, v) AS z_vibration_velocity
FROM (
    SELECT
        *,
        (avg_temp_c - mean_temp_c) / nullif(std_temp_c, 0) AS t,
        (avg_vibration_velocity - mean_vibration_velocity) / nullif(std_vibration_velocity, 0) AS v
    FROM health
    JOIN stats USING (component_key)
)
