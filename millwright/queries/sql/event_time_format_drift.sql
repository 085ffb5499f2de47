-- uses: checked
WITH usage AS (
    SELECT
        feed, _ingest_date, sensor_id,
        CASE
            WHEN event_time IS NULL THEN 'missing'
            WHEN event_ts IS NULL THEN 'unparsed'
            WHEN contains(event_time, '/') THEN 'day_first'
            WHEN length(event_time) = 10 THEN 'iso_date'
            WHEN regexp_matches(event_time, '(Z|[+-]\d\d:\d\d)$') THEN 'iso_zoned'
            WHEN length(event_time) = 16 THEN 'iso_minutes'
            ELSE 'iso_seconds'
        END AS time_format,
        count(*) AS n
    FROM checked
    GROUP BY ALL
),
assessed AS (
    SELECT *, sum(n) OVER (PARTITION BY feed, _ingest_date) AS total, (
        SELECT bool_and(earlier.time_format != usage.time_format)
        FROM usage AS earlier
        WHERE earlier.feed = usage.feed AND earlier.sensor_id = usage.sensor_id
            AND earlier._ingest_date < usage._ingest_date
    ) AS switched
    FROM usage
)
SELECT
    feed, _ingest_date, time_format,
    sum(n)::BIGINT AS readings,
    sum(n) / any_value(total) AS share,
    count(sensor_id) AS sensors,
    count(*) FILTER (switched) AS switched_sensors
FROM assessed
GROUP BY ALL
