-- uses: raw_readings.landed_only, raw_registry.landed_only, checked, registry, cells, headers
WITH lines AS (
    SELECT
        cells.feed, file_path, cells.line_no, cells.uid, added,
        bool_or(required AND list_contains(missing, column_name)) AS lacks_column,
        coalesce(list(column_name ORDER BY position) FILTER (required AND CASE column_type
            WHEN 'double' THEN number IS NULL
            WHEN 'timestamp' THEN checked.event_ts IS NULL
            WHEN 'date' THEN registry.installation_date IS NULL
            ELSE text IS NULL
        END), []) AS failed_columns
    FROM cells
    JOIN headers USING (file_path)
    LEFT JOIN checked ON checked._source_file = file_path AND checked.line_no = cells.line_no
    LEFT JOIN registry ON registry._source_file = file_path AND registry.line_no = cells.line_no
    GROUP BY ALL
)
SELECT
    feed, file_path AS _source_file, uid,
    CASE
        WHEN lacks_column THEN 'missing_column'
        WHEN len(failed_columns) > 0 THEN 'missing_value'
        ELSE 'promoted'
    END AS outcome,
    failed_columns,
    added AS dropped_columns
FROM lines
