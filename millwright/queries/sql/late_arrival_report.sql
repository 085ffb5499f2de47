-- uses: checked
SELECT
    feed,
    event_ts::DATE AS event_day,
    count(*) AS readings,
    count(*) FILTER (delay < 0) AS ahead,
    count(*) FILTER (delay > 1440) AS late,
    median(delay) AS median_delay_minutes,
    max(delay) AS max_delay_minutes,
    count(DISTINCT _ingest_date) AS ingest_dates
FROM (SELECT *, (epoch_us(_ingest_ts) - epoch_us(event_ts)) / 6e7 AS delay FROM checked)
WHERE _is_valid
GROUP BY ALL
