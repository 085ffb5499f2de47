-- The data lines as raw rows.
-- uses: cells
SELECT
    feed,
    split_part(feed, '_', 1) AS kind,
    file_path AS _source_file,
    split_part(file_path, '/', 1) AS _ingest_date,
    line_no,
    uid,
    max(text) FILTER (column_name = 'sensor_id') AS sensor_id,
    max(text) FILTER (column_name = 'event_time') AS event_time,
    max(text) FILTER (column_name = 'status') AS status,
    max(number) FILTER (column_name = 'hertz') AS hertz,
    max(number) FILTER (column_name = 'degrees') AS degrees,
    max(text) FILTER (column_name = 'unit') AS unit,
    max(number) FILTER (column_name = 'acceleration') AS acceleration,
    max(number) FILTER (column_name = 'velocity') AS velocity,
    max(number) FILTER (column_name = 'peak_to_peak') AS peak_to_peak,
    max(number) FILTER (column_name = 'pressure') AS pressure,
    max(text) FILTER (column_name = 'path') AS path,
    max(text) FILTER (column_name = 'installation_date') AS installation_date,
    max(text) FILTER (column_name = 'name') AS name
FROM cells
GROUP BY ALL
