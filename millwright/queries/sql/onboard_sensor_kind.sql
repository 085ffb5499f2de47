-- uses: raw_readings.landed_only, raw_registry.landed_only, mapped
SELECT
    event_ts, component_key, sensor_id,
    'pressure_kpa' AS measurement,
    pressure * if(mapped.unit = 'bar', 100, 6.894757) AS value_double,
    'kPa' AS unit,
    _ingest_date, _source_file
FROM mapped
WHERE kind = 'pressure' AND pressure BETWEEN 0 AND 400 AND mapped.unit IN ('bar', 'psi')
