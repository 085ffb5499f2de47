-- The non-empty lines of the contracted files, numbered from 1 and split into fields.
-- uses: files
SELECT
    file_path,
    row_number() OVER (PARTITION BY file_path ORDER BY position) AS line_no,
    list_transform(
        regexp_extract_all(
            line || separator, '("(?:[^"]|"")*"|[^' || separator || ']*)[' || separator || ']', 1
        ),
        lambda field: nullif(
            if(regexp_full_match(field, '"(?:[^"]|"")*"'), replace(field[2:-2], '""', '"'), field), ''
        )
    ) AS fields
FROM files, unnest(regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n'))
    WITH ORDINALITY AS t (line, position)
WHERE feed IS NOT NULL AND line != ''
