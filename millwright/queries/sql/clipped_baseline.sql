-- uses: series
WITH RECURSIVE passes AS (
    SELECT component_key, signal_name, count(*) AS minute_count, 0 AS rounds, list(minute_value) AS kept
    FROM series
    WHERE signal_name != 'speed_hz'
    GROUP BY component_key, signal_name
    UNION ALL
    SELECT
        component_key, signal_name, minute_count, rounds + 1,
        list_filter(kept, lambda x: abs(x - centre) / spread <= 3 + 1e-9) AS remaining
    FROM (SELECT *, list_avg(kept) AS centre, list_stddev_pop(kept) AS spread FROM passes)
    WHERE rounds < 10 AND spread >= 1e-9 AND len(remaining) < len(kept)
)
SELECT
    component_key, signal_name, minute_count, len(kept) AS kept_minutes, rounds,
    list_avg(kept) AS clipped_mean,
    if(list_stddev_pop(kept) < 1e-9, 0, list_stddev_pop(kept)) AS clipped_std
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY component_key, signal_name)
