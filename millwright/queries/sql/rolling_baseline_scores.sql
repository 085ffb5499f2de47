-- uses: series
WITH trailing_day AS (
    SELECT
        *,
        count(*) OVER past AS baseline_minutes,
        avg(minute_value) OVER past AS rolling_mean,
        if(stddev_pop(minute_value) OVER past < 1e-9, 0, stddev_pop(minute_value) OVER past)
            AS rolling_std,
        (minute_value - rolling_mean) / nullif(rolling_std, 0) AS z
    FROM series
    WHERE signal_name != 'speed_hz'
    WINDOW past AS (
        PARTITION BY component_key, signal_name ORDER BY time_bucket
        RANGE BETWEEN INTERVAL 1440 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    )
)
SELECT * EXCLUDE (z), if(abs(z) <= 1e-9, 0, z) AS z_score FROM trailing_day
