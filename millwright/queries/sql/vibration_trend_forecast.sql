-- uses: health
WITH days AS (
    SELECT component_key, time_bucket::DATE AS event_day, avg(avg_vibration_velocity) AS day_mean
    FROM health
    WHERE avg_vibration_velocity IS NOT NULL
    GROUP BY ALL
),
fits AS (
    SELECT
        today.*,
        count(*)::INT AS days_used,
        regr_slope(past.day_mean, past.event_day - today.event_day - 1) AS slope,
        regr_intercept(past.day_mean, past.event_day - today.event_day - 1) AS level
    FROM days AS today
    JOIN days AS past
        ON past.component_key = today.component_key
        AND today.event_day - past.event_day BETWEEN 0 AND 6
    GROUP BY ALL
)
SELECT
    fits.* EXCLUDE (slope, level),
    CASE WHEN days_used < 3 THEN NULL WHEN abs(slope) <= 1e-9 THEN 0 ELSE slope END AS slope_per_day,
    CASE WHEN days_used < 3 THEN NULL WHEN abs(level) <= 1e-9 THEN 0 ELSE level END AS forecast,
    tomorrow.day_mean AS actual
FROM fits
LEFT JOIN days AS tomorrow
    ON tomorrow.component_key = fits.component_key AND tomorrow.event_day = fits.event_day + 1
