-- uses: series
SELECT
    component_key, signal_name,
    date_trunc('hour', time_bucket) AS hour_start,
    count(*) AS minute_count,
    min(time_bucket) AS first_minute,
    max(time_bucket) AS last_minute,
    first(minute_value ORDER BY time_bucket) AS open_value,
    last(minute_value ORDER BY time_bucket) AS close_value,
    min(minute_value) AS min_value,
    max(minute_value) AS max_value
FROM series
GROUP BY ALL
