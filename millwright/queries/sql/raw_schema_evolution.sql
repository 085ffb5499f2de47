-- uses: raw_rows, headers, file_lines
WITH lines AS (
    SELECT * FROM file_lines JOIN headers USING (file_path)
    WHERE line_no > 1 AND regexp_full_match(feed, '(power|speed|temp|vibration)_readings')
),
new_columns AS (SELECT DISTINCT feed, unnest(added) AS column_name FROM lines),
new_cells AS (
    SELECT
        feed, column_name,
        split_part(file_path, '/', 1) AS _ingest_date,
        fields[list_position(header, column_name)] AS text
    FROM lines JOIN new_columns USING (feed)
    UNION ALL
    SELECT feed, column_name, _ingest_date, NULL FROM raw_rows JOIN new_columns USING (feed)
)
SELECT
    feed, column_name, _ingest_date,
    count(*) AS row_count,
    count(text) AS filled,
    count(DISTINCT text) AS distinct_values,
    min(text) AS least_value,
    max(text) AS greatest_value
FROM new_cells
GROUP BY ALL
