-- uses: scored
SELECT
    *,
    true AS anomaly_flag,
    if(z_temp > 3 + 1e-9, ['TEMP_SPIKE_VS_BASELINE'], [])
        || if(z_vibration_velocity > 1 + 1e-9, ['VIBRATION_SPIKE_VS_BASELINE'], []) AS anomaly_reason
FROM scored
WHERE len(anomaly_reason) > 0
