-- uses: scored
SELECT
    temp_limit::INT AS temp_limit,
    vibration_limit::INT AS vibration_limit,
    count(*) FILTER (hot) AS temp_minutes,
    count(*) FILTER (shaking) AS vibration_minutes,
    count(*) FILTER (hot OR shaking) AS anomalies,
    count(DISTINCT component_key) FILTER (hot OR shaking) AS components
FROM (
    SELECT
        *,
        z_temp > temp_limit + 1e-9 AS hot,
        z_vibration_velocity > vibration_limit + 1e-9 AS shaking
    FROM (FROM range(1, 4) AS a (temp_limit), range(1, 4) AS b (vibration_limit))
    LEFT JOIN scored ON true
)
GROUP BY ALL
