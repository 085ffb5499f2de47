-- uses: raw_rows
SELECT
    feed, _ingest_date,
    count(*) AS row_count,
    count(DISTINCT _source_file) AS file_count,
    (DATE '2026-04-01' - try_strptime(regexp_extract(_ingest_date, '^\d{8}$'), '%Y%m%d')::DATE)::INT
        AS age_days,
    try_cast(
        regexp_extract(contract_json ->> '$.governance.table_tags.retention', '^(\d+)d$', 1) AS INT
    ) AS retention_days,
    coalesce(age_days > retention_days, false) AS expired
FROM raw_rows
LEFT JOIN source_contracts USING (feed)
GROUP BY feed, _ingest_date, contract_json
