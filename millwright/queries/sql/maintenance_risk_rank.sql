-- uses: recommendations
SELECT
    component_key, path, anomaly_count,
    (dense_rank() OVER (PARTITION BY uns_enterprise, uns_site ORDER BY anomaly_count DESC))::INT
        AS site_rank,
    (dense_rank() OVER (
        PARTITION BY uns_enterprise, uns_site, uns_area, uns_machine ORDER BY anomaly_count DESC
    ))::INT AS machine_rank,
    anomaly_count / sum(anomaly_count) OVER (PARTITION BY uns_enterprise, uns_site) AS site_share
FROM recommendations
