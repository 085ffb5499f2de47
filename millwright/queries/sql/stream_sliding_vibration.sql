-- uses: mapped
SELECT
    component_key,
    time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(back) AS window_start,
    count(*) AS readings,
    avg(velocity) AS mean_velocity,
    sqrt(avg(velocity * velocity)) AS rms_velocity,
    max(velocity) AS max_velocity
FROM mapped, (VALUES (0), (5), (10)) AS t (back)
WHERE kind = 'vibration'
GROUP BY ALL
