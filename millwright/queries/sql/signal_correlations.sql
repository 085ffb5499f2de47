-- uses: health, series
WITH pairs AS (
    SELECT
        component_key, x.signal_name[1] || y.signal_name[1] AS pair, count(*) AS n,
        CASE
            WHEN least(stddev_pop(x.minute_value), stddev_pop(y.minute_value)) < 1e-9 THEN NULL
            WHEN abs(corr(x.minute_value, y.minute_value)) <= 1e-9 THEN 0
            ELSE corr(x.minute_value, y.minute_value)
        END AS r
    FROM series AS x
    JOIN series AS y USING (component_key, time_bucket)
    GROUP BY ALL
)
SELECT
    component_key,
    coalesce(max(n) FILTER (pair = 'st'), 0) AS n_speed_temp,
    max(r) FILTER (pair = 'st') AS corr_speed_temp,
    coalesce(max(n) FILTER (pair = 'sv'), 0) AS n_speed_vibration,
    max(r) FILTER (pair = 'sv') AS corr_speed_vibration,
    coalesce(max(n) FILTER (pair = 'tv'), 0) AS n_temp_vibration,
    max(r) FILTER (pair = 'tv') AS corr_temp_vibration
FROM (SELECT DISTINCT component_key FROM health)
LEFT JOIN pairs USING (component_key)
GROUP BY ALL
