-- uses: files, file_lines, declared
SELECT
    file_path, feed, fields AS header, names,
    list_sort(list_distinct(list_filter(fields, lambda n: NOT list_contains(names, n)))) AS added,
    list_sort(list_filter(names, lambda n: NOT list_contains(fields, n))) AS missing
FROM file_lines
JOIN files USING (file_path)
JOIN (SELECT feed, list(column_name ORDER BY position) AS names FROM declared GROUP BY ALL) USING (feed)
WHERE line_no = 1
