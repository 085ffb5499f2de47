-- uses: recommendations
SELECT
    (row_number() OVER (ORDER BY anomaly_count DESC, component_key))::INT AS place,
    component_key, uns_machine, uns_component,
    anomaly_count, latest_anomaly_time, anomaly_reasons, recommendation
FROM recommendations
QUALIFY place <= 20
