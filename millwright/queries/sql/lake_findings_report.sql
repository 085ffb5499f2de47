-- uses: health, anomalies, recommendations
WITH period AS (
    SELECT health.*, anomaly_reason, avg_speed_hz AS s, avg_temp_c AS t, avg_vibration_velocity AS v
    FROM health
    LEFT JOIN (SELECT component_key, time_bucket, anomaly_reason FROM anomalies)
        USING (component_key, time_bucket)
    WHERE time_bucket::DATE BETWEEN '2025-03-31' AND '2025-04-06'
),
pairs AS (
    SELECT component_key, pair, CASE
        WHEN least(stddev_pop(x), stddev_pop(y)) < 1e-9 THEN NULL
        WHEN abs(corr(x, y)) <= 1e-9 THEN 0
        ELSE corr(x, y)
    END AS r
    FROM (
        SELECT component_key, unnest(['st', 'sv', 'tv']) AS pair, unnest([s, s, t]) AS x,
            unnest([t, v, v]) AS y
        FROM period
    )
    WHERE x + y IS NOT NULL
    GROUP BY ALL
),
findings AS (
    SELECT
        component_key, path, count(*) AS minute_count, median(s) AS typical_speed_hz,
        max(st) AS corr_speed_temp, max(sv) AS corr_speed_vibration, max(tv) AS corr_temp_vibration,
        avg((t IS NULL)::INT) AS temp_missing_share,
        avg((power_on_ratio IS NULL)::INT) AS power_missing_share,
        count(anomaly_reason) AS anomalies,
        count(*) FILTER ('VIBRATION_SPIKE_VS_BASELINE' IN anomaly_reason) AS vibration_anomalies,
        max(time_bucket) FILTER (anomaly_reason IS NOT NULL) AS latest_anomaly_time,
        max(recommendation) AS recommendation
    FROM period
    LEFT JOIN (PIVOT pairs ON pair IN ('st', 'sv', 'tv') USING max(r)) USING (component_key)
    LEFT JOIN (SELECT component_key, recommendation FROM recommendations) USING (component_key)
    GROUP BY component_key, path
)
SELECT *, row_number() OVER (ORDER BY anomalies DESC, component_key) AS priority FROM findings
