-- uses: dimension, facts, health
WITH counts (table_name, column_name, rows_checked, passed) AS (
    SELECT 'dim_component', 'path', count(*), count(path) FROM dimension
    UNION ALL SELECT 'dim_component', 'component_key', count(*), count(component_key) FROM dimension
    UNION ALL SELECT 'fact_measurement_long', 'event_ts', count(*), count(event_ts) FROM facts
    UNION ALL SELECT 'fact_measurement_long', 'component_key', count(*), count(component_key) FROM facts
    UNION ALL SELECT 'fact_measurement_long', 'measurement', count(*), count(measurement) FROM facts
    UNION ALL SELECT 'component_health_1m', 'time_bucket', count(*), count(time_bucket) FROM health
    UNION ALL SELECT 'component_health_1m', 'component_key', count(*), count(component_key) FROM health
)
SELECT
    table_name,
    column_name || '_not_null' AS expectation,
    rows_checked,
    passed,
    rows_checked - passed AS failed,
    passed / nullif(rows_checked, 0) AS pass_rate
FROM counts
