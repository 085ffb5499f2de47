-- uses: stored_by_date, cells, declared
WITH warned AS (
    SELECT
        feed, split_part(file_path, '/', 1) AS ingest_date,
        count(DISTINCT (file_path, line_no)) AS warned_rows
    FROM cells JOIN declared USING (feed, column_name), unnest(quality) AS t (entry)
    WHERE CASE entry ->> 'rule'
        WHEN 'regex' THEN NOT regexp_full_match(text, entry ->> 'expr')
        WHEN 'contains' THEN NOT contains(text, entry ->> 'expr')
    END
    GROUP BY ALL
)
SELECT
    ingest_date, feed, loaded_rows, loaded_invalid_rows AS quarantined_rows,
    coalesce(warned_rows, 0) AS warned_rows, bronze_rows, orphan_rows, fact_rows
FROM stored_by_date
LEFT JOIN warned USING (feed, ingest_date)
WHERE ingest_date != ''
