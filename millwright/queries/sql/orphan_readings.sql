-- uses: checked, sensors
SELECT
    kind, sensor_id,
    count(*) AS readings,
    min(event_ts) AS first_event_ts,
    max(event_ts) AS last_event_ts,
    count(DISTINCT _source_file) AS file_count
FROM checked
ANTI JOIN sensors USING (kind, sensor_id)
WHERE _is_valid
GROUP BY ALL
