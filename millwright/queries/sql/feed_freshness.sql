-- uses: raw_rows
SELECT
    feed, last_ingest_ts,
    date_diff('microsecond', last_ingest_ts, TIMESTAMP '2025-04-08') / 6e7 AS lag_minutes,
    coalesce((contract_json ->> '$.freshness.max_ingest_lag_minutes')::INT, 1440) AS max_lag_minutes,
    coalesce(lag_minutes > max_lag_minutes, true) AS stale
FROM source_contracts
LEFT JOIN (
    SELECT feed, make_timestamp(epoch_us(max(_ingest_ts))) AS last_ingest_ts
    FROM raw_rows
    WHERE _ingest_ts <= TIMESTAMPTZ '2025-04-08 00:00:00+00'
    GROUP BY ALL
) USING (feed)
