-- uses: checked
WITH gaps AS (
    SELECT
        feed, sensor_id,
        lag(event_ts) OVER (PARTITION BY feed, sensor_id ORDER BY event_ts) AS gap_start,
        event_ts AS gap_end,
        date_diff('microsecond', gap_start, gap_end) / 6e7 AS gap_minutes
    FROM checked
    WHERE _is_valid
)
SELECT *, (
    SELECT count(*) FROM checked
    WHERE NOT _is_valid AND feed = gaps.feed AND sensor_id = gaps.sensor_id
        AND event_ts > gap_start AND event_ts < gap_end
) AS quarantined_inside
FROM gaps
WHERE gap_minutes > 1440
