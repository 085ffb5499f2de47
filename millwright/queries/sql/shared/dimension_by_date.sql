-- The dimension as it stood after each ingest date.
-- uses: registry
WITH winners AS (
    SELECT as_of, registry.*
    FROM registry
    JOIN (SELECT DISTINCT _ingest_date AS as_of FROM registry) ON _ingest_date <= as_of
    WHERE path IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY as_of, path, kind
        ORDER BY installation_date DESC NULLS LAST, sensor_id DESC NULLS LAST, name DESC NULLS LAST
    ) = 1
)
SELECT
    as_of, component_key, path,
    first(name ORDER BY kind) FILTER (name IS NOT NULL) AS component_name,
    uns_enterprise, uns_site, uns_area, uns_machine, uns_component,
    max(sensor_id) FILTER (kind = 'power') AS sensor_id_power,
    max(installation_date) FILTER (kind = 'power') AS installation_date_power,
    max(sensor_id) FILTER (kind = 'speed') AS sensor_id_speed,
    max(installation_date) FILTER (kind = 'speed') AS installation_date_speed,
    max(sensor_id) FILTER (kind = 'temp') AS sensor_id_temp,
    max(installation_date) FILTER (kind = 'temp') AS installation_date_temp,
    max(sensor_id) FILTER (kind = 'vibration') AS sensor_id_vibration,
    max(installation_date) FILTER (kind = 'vibration') AS installation_date_vibration
FROM winners
GROUP BY ALL
