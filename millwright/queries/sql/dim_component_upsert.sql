-- uses: dimension, dimension_by_date
WITH changes AS (
    SELECT component_key, as_of
    FROM (
        SELECT component_key, as_of, struct_pack(*COLUMNS(* EXCLUDE (as_of))) AS content
        FROM dimension_by_date
    )
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY component_key ORDER BY as_of)
)
SELECT * FROM dimension
JOIN (
    SELECT component_key, min(as_of) AS first_seen, max(as_of) AS last_changed, count(*) AS versions
    FROM changes
    GROUP BY ALL
) USING (component_key)
