-- uses: raw_rows
SELECT
    feed, uid,
    count(*) AS row_count,
    count(DISTINCT struct_pack(
        sensor_id, event_time, status, hertz, degrees, unit, acceleration, velocity, peak_to_peak,
        path, installation_date, name
    )) AS versions,
    count(DISTINCT _source_file) AS file_count,
    min(_ingest_date) AS first_ingest_date,
    max(_ingest_date) AS last_ingest_date
FROM raw_rows
WHERE uid IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
