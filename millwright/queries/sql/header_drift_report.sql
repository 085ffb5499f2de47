-- uses: files, headers
SELECT
    file_path,
    files.feed,
    CASE
        WHEN files.feed IS NULL THEN 'unmatched'
        WHEN header IS NULL THEN 'empty'
        WHEN len(missing) > 0 THEN 'breaking'
        WHEN len(added) > 0 THEN 'additive'
        WHEN header IS DISTINCT FROM names THEN 'reordered'
        ELSE 'ok'
    END AS status,
    coalesce(added, []) AS added_columns,
    coalesce(missing, []) AS missing_columns
FROM files
LEFT JOIN headers USING (file_path)
