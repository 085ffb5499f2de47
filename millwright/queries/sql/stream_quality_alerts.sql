-- uses: checked
SELECT
    feed, sensor_id, _ingest_date,
    count(*) AS readings,
    count(*) FILTER (NOT _is_valid) AS quarantined,
    quarantined / readings AS quarantine_share,
    readings >= 20 AND quarantined * 10 > readings AS alert
FROM checked
GROUP BY feed, sensor_id, _ingest_date
