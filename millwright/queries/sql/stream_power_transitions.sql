-- uses: checked
WITH states AS (
    SELECT sensor_id, event_ts AS changed_at, min(status) AS new_state
    FROM checked
    WHERE kind = 'power' AND _is_valid
    GROUP BY ALL
),
runs AS (
    SELECT * FROM states
    QUALIFY new_state IS DISTINCT FROM lag(new_state) OVER (PARTITION BY sensor_id ORDER BY changed_at)
)
SELECT
    *,
    lag(changed_at) OVER (PARTITION BY sensor_id ORDER BY changed_at) AS previous_since,
    date_diff('microsecond', previous_since, changed_at) / 1e6 AS previous_seconds
FROM runs
QUALIFY previous_since IS NOT NULL
