-- uses: registry
SELECT
    kind, uid, path, installation_date, sensor_id, name,
    uns_enterprise, uns_site, uns_area, uns_machine, uns_component, _ingest_date, _source_file
FROM registry
