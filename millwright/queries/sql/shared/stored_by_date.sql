-- Per standard feed, the rows in each layer once the landing folders up to ingest_date are through.
-- The empty ingest_date stands for the history alone.
-- uses: raw_readings.with_landed, raw_registry.with_landed, checked, registry
WITH dates AS (
    SELECT split_part(file_path, '/', 1) AS ingest_date FROM landing_files UNION SELECT ''
),
feeds AS (
    SELECT kind || '_' || part AS feed, if(kind = 'vibration', 3, 1) AS measures
    FROM unnest(['power', 'speed', 'temp', 'vibration']) AS k (kind),
        unnest(['readings', 'components']) AS p (part)
),
known AS (
    SELECT kind, sensor_id, min(if(_ingest_ts IS NULL, _ingest_date, '')) AS known_from
    FROM registry WHERE path IS NOT NULL GROUP BY ALL
),
stored AS (
    SELECT feed, if(_ingest_ts IS NULL, _ingest_date, '') AS folder, _is_valid,
        coalesce(known_from, 'never') AS known_from
    FROM checked LEFT JOIN known USING (kind, sensor_id)
    UNION ALL
    SELECT feed, if(_ingest_ts IS NULL, _ingest_date, ''), true, NULL FROM registry
)
SELECT
    ingest_date, feeds.feed,
    count(folder) AS raw_rows,
    count(*) FILTER (_is_valid) AS bronze_rows,
    count(*) FILTER (NOT _is_valid) AS quarantined_rows,
    count(*) FILTER (_is_valid AND known_from > ingest_date) AS orphan_rows,
    count(*) FILTER (_is_valid AND known_from <= ingest_date) * max(measures) AS fact_rows,
    count(*) FILTER (folder = ingest_date) AS loaded_rows,
    count(*) FILTER (folder = ingest_date AND NOT _is_valid) AS loaded_invalid_rows
FROM dates
CROSS JOIN feeds
LEFT JOIN stored ON stored.feed = feeds.feed AND folder <= ingest_date
GROUP BY ALL
