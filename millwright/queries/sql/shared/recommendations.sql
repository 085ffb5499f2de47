-- uses: anomalies
SELECT
    *,
    CASE anomaly_reasons
        WHEN ['TEMP_SPIKE_VS_BASELINE']
            THEN 'Check lubrication/friction points; temperature spike vs baseline detected.'
        WHEN ['VIBRATION_SPIKE_VS_BASELINE']
            THEN 'Inspect bearings/mountings; vibration spike vs baseline detected.'
        ELSE 'Inspect bearings/mountings and check lubrication; vibration + temperature spikes vs baseline.'
    END AS recommendation
FROM (
    SELECT
        component_key, path, component_name,
        uns_enterprise, uns_site, uns_area, uns_machine, uns_component,
        count(*) AS anomaly_count,
        max(time_bucket) AS latest_anomaly_time,
        list_sort(list_distinct(flatten(list(anomaly_reason)))) AS anomaly_reasons
    FROM anomalies
    GROUP BY ALL
)
