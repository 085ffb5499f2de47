-- uses: files, cells, rescued
SELECT
    feed,
    file_path AS _source_file,
    split_part(file_path, '/', 1) AS _ingest_date,
    make_timestamp(epoch_us(modified_at)) AS _source_file_mod_time,
    strlen(file_text) AS _source_file_size,
    row_count,
    (SELECT count(DISTINCT line_no) FROM rescued WHERE file_path = files.file_path) AS rescued_rows,
    null_cells
FROM files
JOIN (
    SELECT
        file_path,
        count(DISTINCT line_no) AS row_count,
        count(*) FILTER (if(column_type = 'double', number IS NULL, text IS NULL)) AS null_cells
    FROM cells
    GROUP BY ALL
) USING (file_path)
