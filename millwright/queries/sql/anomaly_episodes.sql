-- uses: anomalies
WITH marked AS (
    SELECT *, coalesce(time_bucket - lag(time_bucket) OVER in_order > INTERVAL 5 MINUTE, true) AS opens
    FROM anomalies
    WINDOW in_order AS (PARTITION BY component_key ORDER BY time_bucket)
)
SELECT
    component_key,
    min(time_bucket) AS episode_start,
    max(time_bucket) AS episode_end,
    count(*) AS anomalous_minutes,
    list_sort(list_distinct(flatten(list(anomaly_reason)))) AS reasons,
    max(z_temp) FILTER (z_temp > 3 + 1e-9) AS peak_z_temp,
    max(z_vibration_velocity) FILTER (z_vibration_velocity > 1 + 1e-9) AS peak_z_vibration_velocity
FROM (
    SELECT *, sum(opens::INT) OVER (PARTITION BY component_key ORDER BY time_bucket) AS episode
    FROM marked
)
GROUP BY component_key, episode
