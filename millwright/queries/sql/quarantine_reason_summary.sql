-- uses: checked
SELECT
    feed, _ingest_date, reason,
    count(*) AS readings,
    count(*) FILTER (len(_quarantine_reason) = 1) AS only_reason,
    count(DISTINCT sensor_id) AS sensors,
    count(*) / any_value(total) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY feed, _ingest_date) AS total FROM checked),
    unnest(_quarantine_reason) AS t (reason)
GROUP BY ALL
