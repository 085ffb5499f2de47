-- uses: facts
WITH minutes AS (
    SELECT
        component_key,
        measurement AS signal_name,
        date_trunc('minute', event_ts) AS time_bucket,
        _ingest_date <= '20250331' AS frozen,
        count(*) AS readings,
        avg(value_double) AS minute_value
    FROM facts
    WHERE measurement IN ('temp_c', 'vibration_velocity')
    GROUP BY ALL
)
SELECT
    component_key, signal_name, time_bucket, readings, minute_value,
    (minute_value - centre) / spread AS z_score
FROM minutes
JOIN (
    SELECT component_key, signal_name, avg(minute_value) AS centre, stddev_pop(minute_value) AS spread
    FROM minutes
    WHERE frozen
    GROUP BY ALL
) USING (component_key, signal_name)
WHERE NOT frozen AND spread >= 1e-9 AND z_score > if(signal_name = 'temp_c', 3, 1) + 1e-9
