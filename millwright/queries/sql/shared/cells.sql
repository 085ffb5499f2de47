-- One row per data line and declared column, with the text as sent and the number in it.
-- uses: file_lines, headers, declared
SELECT
    feed, file_path, line_no, position, column_name, column_type, required,
    fields[list_position(header, 'uid')] AS uid,
    fields[list_position(header, column_name)] AS text,
    if(
        regexp_full_match(text, '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN'),
        try_cast(text AS DOUBLE),
        NULL
    ) AS number
FROM file_lines
JOIN headers USING (file_path)
JOIN declared USING (feed)
WHERE line_no > 1
