-- uses: anomalies, health
SELECT
    a.component_key, a.time_bucket, a.anomaly_reason,
    CASE coalesce(known.power_on_ratio, -1)
        WHEN -1 THEN 'UNKNOWN' WHEN 1 THEN 'ON' WHEN 0 THEN 'OFF' ELSE 'MIXED'
    END AS machine_state,
    known.time_bucket AS state_minute,
    date_diff('minute', stopped.time_bucket, a.time_bucket) AS minutes_since_off
FROM anomalies AS a
ASOF LEFT JOIN (SELECT * FROM health WHERE power_on_ratio IS NOT NULL) AS known
    ON a.component_key = known.component_key AND a.time_bucket >= known.time_bucket
ASOF LEFT JOIN (SELECT * FROM health WHERE power_on_ratio < 1) AS stopped
    ON a.component_key = stopped.component_key AND a.time_bucket >= stopped.time_bucket
