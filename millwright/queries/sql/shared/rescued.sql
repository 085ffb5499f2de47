-- uses: cells, file_lines, headers
SELECT feed, file_path, line_no, uid, column_name, 'not_a_number' AS cause, text AS raw_text
FROM cells
WHERE column_type = 'double' AND text IS NOT NULL AND number IS NULL
UNION ALL
SELECT
    feed, file_path, line_no, fields[list_position(header, 'uid')], '_c' || (position - 1),
    'surplus', text
FROM file_lines JOIN headers USING (file_path), unnest(fields) WITH ORDINALITY AS t (text, position)
WHERE position > len(header) AND text IS NOT NULL
