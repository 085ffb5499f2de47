-- uses: checked
SELECT
    feed, sensor_id, event_ts,
    count(*) AS row_count,
    count(DISTINCT uid) AS distinct_uids,
    count(DISTINCT _source_file) AS file_count
FROM checked
WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
