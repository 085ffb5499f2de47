-- uses: health
WITH pairs AS (
    SELECT early.component_key, lag_minutes, early.avg_vibration_velocity AS x, late.avg_temp_c AS y
    FROM (SELECT *, unnest(range(11))::INT AS lag_minutes FROM health) AS early
    JOIN health AS late
        ON late.component_key = early.component_key
        AND late.time_bucket = early.time_bucket + to_minutes(lag_minutes)
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT
    component_key, lag_minutes, count(*) AS pairs,
    CASE
        WHEN least(stddev_pop(x), stddev_pop(y)) < 1e-9 THEN NULL
        WHEN abs(corr(x, y)) <= 1e-9 THEN 0
        ELSE corr(x, y)
    END AS correlation
FROM pairs
GROUP BY ALL
