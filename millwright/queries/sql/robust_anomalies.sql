-- uses: series
WITH centred AS (
    SELECT *, median(minute_value) OVER (PARTITION BY component_key, signal_name) AS median_value
    FROM series
    WHERE signal_name != 'speed_hz'
)
SELECT
    *,
    median(abs(minute_value - median_value)) OVER (PARTITION BY component_key, signal_name) AS mad,
    (minute_value - median_value) / (1.4826 * mad) AS robust_score
FROM centred
QUALIFY mad >= 1e-9 AND robust_score > 3 + 1e-9
