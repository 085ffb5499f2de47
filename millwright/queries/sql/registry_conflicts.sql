-- uses: registry
WITH pairs AS (
    SELECT DISTINCT kind, sensor_id, path FROM registry WHERE sensor_id || path IS NOT NULL
)
SELECT
    kind, 'sensor_on_many_paths' AS conflict_type, sensor_id AS subject,
    list(path ORDER BY path) AS members, count(*) AS member_count
FROM pairs GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT kind, 'path_with_many_sensors', path, list(sensor_id ORDER BY sensor_id), count(*)
FROM pairs GROUP BY ALL HAVING count(*) > 1
