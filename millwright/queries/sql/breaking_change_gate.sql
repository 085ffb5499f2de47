-- uses: stored_by_date, cells, headers
WITH breaks AS (
    SELECT
        feed, split_part(file_path, '/', 1) AS ingest_date,
        count(DISTINCT file_path) AS breaking_files,
        list_sort(list(DISTINCT column_name)) AS missing_columns
    FROM cells JOIN headers USING (feed, file_path)
    WHERE required AND list_contains(missing, column_name)
    GROUP BY ALL
),
states AS (
    SELECT
        *,
        [bronze_rows, quarantined_rows, fact_rows] AS promoted,
        lag([bronze_rows, quarantined_rows, fact_rows])
            OVER (PARTITION BY feed ORDER BY ingest_date) AS held,
        ingest_date IN (SELECT ingest_date FROM breaks) AS broken
    FROM stored_by_date
)
SELECT
    ingest_date, attempt, feed, outcome,
    coalesce(breaking_files, 0) AS breaking_files,
    coalesce(missing_columns, []) AS missing_columns,
    raw_rows,
    if(outcome = 'failed', held, promoted)[1] AS bronze_rows,
    if(outcome = 'failed', held, promoted)[2] AS quarantined_rows,
    if(outcome = 'failed', held, promoted)[3] AS fact_rows
FROM states
JOIN (VALUES (false, 1, 'completed'), (true, 1, 'failed'), (true, 2, 'completed'))
    AS attempts (broken, attempt, outcome) USING (broken)
LEFT JOIN breaks USING (feed, ingest_date)
WHERE ingest_date != ''
