-- uses: mapped
WITH marked AS (
    SELECT *, coalesce(event_ts - lag(event_ts) OVER in_order > INTERVAL 10 MINUTE, true) AS opens
    FROM mapped
    WINDOW in_order AS (PARTITION BY component_key ORDER BY event_ts)
)
SELECT
    component_key,
    min(event_ts) AS session_start,
    max(event_ts) AS session_end,
    count(*) AS readings,
    avg(hertz) AS avg_speed_hz,
    max(velocity) AS max_vibration_velocity
FROM (
    SELECT *, sum(opens::INT) OVER (PARTITION BY component_key ORDER BY event_ts) AS session_no
    FROM marked
)
GROUP BY component_key, session_no
