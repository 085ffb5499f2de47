-- uses: facts
WITH points AS (
    SELECT
        measurement, sensor_id, component_key, event_ts,
        if(count(DISTINCT value_double) = 1, min(value_double), NULL) AS stuck_value
    FROM facts
    WHERE value_double IS NOT NULL
    GROUP BY ALL
),
islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY measurement, sensor_id ORDER BY event_ts)
        - row_number() OVER (PARTITION BY measurement, sensor_id, stuck_value ORDER BY event_ts)
        AS island
    FROM points
)
SELECT
    measurement, sensor_id, min(event_ts) AS run_start, max(event_ts) AS run_end,
    count(*) AS time_count, stuck_value, component_key
FROM islands
WHERE stuck_value IS NOT NULL
GROUP BY measurement, sensor_id, component_key, stuck_value, island
HAVING time_count >= 10
