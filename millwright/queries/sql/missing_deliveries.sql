-- uses: raw_readings
WITH deliveries AS (
    SELECT DISTINCT
        kind || '_readings' AS feed,
        coalesce(nullif(regexp_extract(_source_file, 'gw\d+'), ''), 'unknown') AS gateway,
        _ingest_date
    FROM raw_readings
),
expected AS (
    SELECT feed, gateway, day, bool_or(_ingest_date = strftime(day, '%Y%m%d')) AS delivered
    FROM deliveries, (SELECT DATE '2025-03-25' + range::INT AS day FROM range(14))
    GROUP BY ALL
)
SELECT
    feed, gateway, day AS missing_date,
    NOT bool_or(delivered) OVER (PARTITION BY feed, day) AS whole_feed,
    min(if(delivered, day, NULL)) OVER (PARTITION BY feed, gateway ORDER BY day DESC) AS next_delivery
FROM expected
QUALIFY NOT delivered
