-- uses: checked, sensors
SELECT
    feed, _source_file,
    count(*) AS raw_rows,
    count(*) FILTER (_is_valid) AS valid_rows,
    count(*) FILTER (NOT _is_valid) AS quarantined_rows,
    count(path) FILTER (_is_valid) AS mapped_rows,
    count(*) FILTER (_is_valid AND path IS NULL) AS orphan_rows,
    mapped_rows * if(feed = 'vibration_readings', 3, 1) AS fact_rows,
    count(DISTINCT path) FILTER (_is_valid) AS components
FROM checked
LEFT JOIN sensors USING (kind, sensor_id)
GROUP BY feed, _source_file
