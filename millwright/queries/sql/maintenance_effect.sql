-- uses: scored
WITH signals AS (
    SELECT
        component_key, path, time_bucket,
        unnest(['temp_c', 'vibration_velocity']) AS signal_name,
        unnest([avg_temp_c, avg_vibration_velocity]) AS value,
        unnest([z_temp > 3 + 1e-9, z_vibration_velocity > 1 + 1e-9]) AS anomalous
    FROM scored
),
around AS (
    SELECT
        *,
        epoch_us(opened_at) - epoch_us(time_bucket) BETWEEN 1 AND 172800000000 AS earlier,
        epoch_us(time_bucket) - epoch_us(closed_at) BETWEEN 0 AND 172799999999 AS later
    FROM work_orders JOIN signals USING (path)
    WHERE closed_at >= opened_at AND value IS NOT NULL
)
SELECT
    work_order_id, signal_name, component_key, order_type,
    count(*) FILTER (earlier) AS minutes_before,
    count(*) FILTER (later) AS minutes_after,
    avg(value) FILTER (earlier) AS mean_before,
    avg(value) FILTER (later) AS mean_after,
    if(abs(mean_after - mean_before) <= 1e-9, 0, mean_after - mean_before) AS mean_change,
    count(*) FILTER (earlier AND anomalous) AS anomalies_before,
    count(*) FILTER (later AND anomalous) AS anomalies_after
FROM around
WHERE earlier OR later
GROUP BY work_order_id, signal_name, component_key, order_type
