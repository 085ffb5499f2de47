-- uses: facts
WITH successions AS (
    SELECT
        component_key, measurement,
        sensor_id AS new_sensor_id,
        lag(sensor_id) OVER in_order AS old_sensor_id,
        installation_date AS installed_on,
        lag(count(*)) OVER in_order AS old_readings,
        count(*) AS new_readings,
        lag(avg(value_double)) OVER in_order AS old_mean,
        avg(value_double) AS new_mean
    FROM facts
    WHERE value_double IS NOT NULL
    GROUP BY component_key, measurement, sensor_id, installation_date
    WINDOW in_order AS (
        PARTITION BY component_key, measurement ORDER BY installation_date NULLS FIRST, sensor_id
    )
)
SELECT *, if(abs(new_mean - old_mean) <= 1e-9, 0, new_mean - old_mean) AS shift
FROM successions
WHERE old_sensor_id IS NOT NULL
