-- uses: mapped, registry
SELECT *, coalesce(path_then != current_path, false) AS moved
FROM (
    SELECT kind, uid, sensor_id, event_ts, path AS current_path, (
        SELECT first(r.path ORDER BY r.installation_date DESC NULLS LAST, r.path DESC)
        FROM registry AS r
        WHERE r.kind = mapped.kind AND r.sensor_id = mapped.sensor_id AND r.path IS NOT NULL
            AND (r.installation_date IS NULL OR r.installation_date <= mapped.event_ts::DATE)
    ) AS path_then
    FROM mapped
)
