-- uses: anomalies, facts
WITH evidence AS (
    SELECT
        _source_file, component_key, time_bucket,
        count(DISTINCT _source_file) OVER (PARTITION BY component_key, time_bucket) AS files
    FROM (SELECT *, date_trunc('minute', event_ts) AS time_bucket FROM facts)
    JOIN anomalies USING (component_key, time_bucket)
    WHERE list_contains(anomaly_reason, CASE measurement
        WHEN 'temp_c' THEN 'TEMP_SPIKE_VS_BASELINE'
        WHEN 'vibration_velocity' THEN 'VIBRATION_SPIKE_VS_BASELINE'
    END)
)
SELECT
    _source_file,
    count(*) AS evidence_rows,
    count(DISTINCT (component_key, time_bucket)) AS anomalies,
    count(DISTINCT component_key) AS components,
    count(DISTINCT (component_key, time_bucket)) FILTER (files = 1) AS sole_source_anomalies
FROM evidence
GROUP BY ALL
