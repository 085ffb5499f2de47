-- uses: mapped
WITH minutes_so_far AS (
    SELECT
        as_of, component_key, date_trunc('minute', event_ts) AS time_bucket,
        min(_ingest_date) AS first_date, max(_ingest_date) AS last_date,
        avg(hertz) AS s, avg(degrees_c) AS t, avg(velocity) AS v
    FROM mapped
    JOIN (SELECT DISTINCT component_key, _ingest_date AS as_of FROM mapped) USING (component_key)
    WHERE _ingest_date <= as_of
    GROUP BY ALL
)
SELECT
    as_of AS _ingest_date, component_key,
    count(*) FILTER (first_date = as_of) AS inserted_minutes,
    count(*) FILTER (first_date < as_of AND last_date = as_of) AS updated_minutes,
    avg(s) AS mean_speed_hz,
    if(stddev_pop(s) < 1e-9, 0, stddev_pop(s)) AS std_speed_hz,
    avg(t) AS mean_temp_c,
    if(stddev_pop(t) < 1e-9, 0, stddev_pop(t)) AS std_temp_c,
    avg(v) AS mean_vibration_velocity,
    if(stddev_pop(v) < 1e-9, 0, stddev_pop(v)) AS std_vibration_velocity
FROM minutes_so_far
GROUP BY as_of, component_key
