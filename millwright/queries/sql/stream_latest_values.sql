-- uses: facts
SELECT
    component_key, measurement, event_ts, sensor_id, value_double, value_string, unit,
    count(*) OVER (PARTITION BY component_key, measurement) AS readings
FROM facts
QUALIFY row_number() OVER (
    PARTITION BY component_key, measurement
    ORDER BY event_ts DESC, sensor_id DESC, value_double DESC, value_string DESC
) = 1
