-- uses: dimension, checked
SELECT
    component_key, kind, sensor_id, last_event_ts,
    date_diff('microsecond', last_event_ts, TIMESTAMP '2025-04-07') / 6e7 AS lag_minutes,
    coalesce(lag_minutes > 1440, true) AS stale
FROM dimension UNPIVOT (sensor_id FOR kind IN (
    sensor_id_power AS 'power', sensor_id_speed AS 'speed',
    sensor_id_temp AS 'temp', sensor_id_vibration AS 'vibration'
))
LEFT JOIN (
    SELECT kind, sensor_id, max(event_ts) AS last_event_ts
    FROM checked
    WHERE _is_valid AND event_ts <= TIMESTAMP '2025-04-07'
    GROUP BY ALL
) USING (kind, sensor_id)
