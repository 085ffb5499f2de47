-- uses: raw_rows, declared
SELECT
    feed, column_name, _ingest_date,
    count(*) AS row_count,
    count(*) - count(number) AS null_count,
    count(*) FILTER (NOT isfinite(number)) AS nonfinite_count,
    count(try_cast(_rescued_data AS JSON) ->> column_name) AS rescued_count,
    min(number) FILTER (isfinite(number)) AS min_value,
    max(number) FILTER (isfinite(number)) AS max_value,
    avg(number) FILTER (isfinite(number)) AS mean_value
FROM raw_rows UNPIVOT INCLUDE NULLS (
    number FOR column_name IN (hertz, degrees, acceleration, velocity, peak_to_peak)
)
JOIN declared USING (feed, column_name)
WHERE column_type = 'double' AND (tags ->> 'classification') = 'telemetry'
GROUP BY ALL
