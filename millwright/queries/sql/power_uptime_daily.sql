-- uses: mapped
WITH spans AS (
    SELECT
        component_key, event_ts, min(status) AS state,
        least(
            lead(event_ts) OVER (PARTITION BY component_key ORDER BY event_ts),
            event_ts + INTERVAL 60 MINUTE
        ) AS held_until
    FROM mapped
    WHERE kind = 'power'
    GROUP BY component_key, event_ts
),
parts AS (
    SELECT *, date_diff(
        'microsecond',
        greatest(event_ts, event_day::TIMESTAMP),
        least(held_until, (event_day + 1)::TIMESTAMP)
    ) / 1e6 AS duration
    FROM (SELECT *, unnest([event_ts::DATE, event_ts::DATE + 1]) AS event_day FROM spans)
)
SELECT
    component_key, event_day,
    sum(if(state = 'ON', duration, 0)) AS on_seconds,
    sum(if(state = 'OFF', duration, 0)) AS off_seconds,
    on_seconds / sum(duration) AS uptime_ratio
FROM parts
WHERE duration > 0
GROUP BY component_key, event_day
