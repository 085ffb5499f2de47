-- uses: rescued
SELECT feed, file_path AS _source_file, uid, column_name, cause, raw_text FROM rescued
