-- uses: health
SELECT
    health.component_key, health.time_bucket, health.power_on_ratio,
    known.power_on_ratio AS filled_power_on_ratio,
    date_diff('minute', known.time_bucket, health.time_bucket) AS age_minutes
FROM health
ASOF LEFT JOIN (SELECT * FROM health WHERE power_on_ratio IS NOT NULL) AS known
    ON health.component_key = known.component_key AND health.time_bucket >= known.time_bucket
