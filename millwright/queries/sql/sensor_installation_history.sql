-- uses: registry
WITH entries AS (
    SELECT kind, sensor_id, installation_date AS valid_from, max(path) AS path
    FROM registry
    WHERE sensor_id IS NOT NULL AND path IS NOT NULL AND installation_date IS NOT NULL
    GROUP BY ALL
),
moves AS (
    SELECT * FROM entries
    QUALIFY path IS DISTINCT FROM lag(path) OVER (PARTITION BY kind, sensor_id ORDER BY valid_from)
),
stays AS (
    SELECT
        kind, sensor_id, valid_from,
        lead(valid_from) OVER (PARTITION BY kind, sensor_id ORDER BY valid_from) AS valid_to,
        path
    FROM moves
)
SELECT *, (
    SELECT min(other.valid_from)
    FROM stays AS other
    WHERE other.kind = stays.kind AND other.path = stays.path AND other.sensor_id != stays.sensor_id
        AND other.valid_from > stays.valid_from
        AND (stays.valid_to IS NULL OR other.valid_from <= stays.valid_to)
) AS replaced_on
FROM stays
