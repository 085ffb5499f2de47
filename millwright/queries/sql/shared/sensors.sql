-- uses: registry
SELECT kind, sensor_id, path, component_key, installation_date
FROM registry
WHERE path IS NOT NULL AND sensor_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY kind, sensor_id ORDER BY installation_date DESC NULLS LAST, path DESC
) = 1
