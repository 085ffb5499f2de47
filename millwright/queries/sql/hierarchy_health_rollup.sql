-- uses: scored
SELECT
    level,
    array_to_string(string_split(path, '/')[1:depth], '/') AS node,
    time_bucket::DATE AS event_day,
    count(DISTINCT component_key) AS components,
    count(*) AS component_minutes,
    count(*) FILTER (z_temp > 3 + 1e-9 OR z_vibration_velocity > 1 + 1e-9) AS anomalies,
    avg(avg_temp_c) AS avg_temp_c,
    avg(avg_vibration_velocity) AS avg_vibration_velocity
FROM scored, (VALUES ('enterprise', 1), ('site', 2), ('area', 3), ('machine', 4)) AS t (level, depth)
WHERE len(string_split(path, '/')) >= depth
GROUP BY ALL
