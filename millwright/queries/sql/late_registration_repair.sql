-- uses: checked, registry
WITH first_known AS (
    SELECT kind, sensor_id, _ingest_date AS released_on, component_key
    FROM registry
    WHERE path IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY kind, sensor_id
        ORDER BY _ingest_date, installation_date DESC NULLS LAST, path DESC
    ) = 1
)
SELECT kind, uid, sensor_id, event_ts, _ingest_date, released_on, component_key
FROM checked
JOIN first_known USING (kind, sensor_id)
WHERE _is_valid AND _ingest_date < released_on
