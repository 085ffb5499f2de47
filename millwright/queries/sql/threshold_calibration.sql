-- uses: scored
WITH days AS (
    SELECT path, time_bucket::DATE AS day, max(z_temp) AS t, max(z_vibration_velocity) AS v
    FROM scored
    GROUP BY ALL
),
cases AS (
    SELECT *, EXISTS (
        SELECT 1 FROM work_orders
        WHERE order_type = 'breakdown' AND work_orders.path = days.path
            AND make_timestamp(epoch_us(opened_at))::DATE - day IN (1, 2)
    ) AS positive
    FROM days
),
outcomes AS (
    SELECT
        temp_limit, vibration_limit,
        coalesce(t > temp_limit + 1e-9 OR v > vibration_limit + 1e-9, false) AS alerts,
        positive
    FROM (
        SELECT a.range / 2 AS temp_limit, b.range / 2 AS vibration_limit
        FROM range(2, 9) AS a, range(2, 9) AS b
    )
    LEFT JOIN cases ON true
)
SELECT
    temp_limit, vibration_limit,
    count(*) FILTER (alerts AND positive) AS true_alerts,
    count(*) FILTER (alerts AND NOT positive) AS false_alerts,
    count(*) FILTER (NOT alerts AND positive) AS missed,
    coalesce(2 * true_alerts / nullif(2 * true_alerts + false_alerts + missed, 0), 0) AS f1,
    row_number() OVER (ORDER BY f1 DESC, temp_limit DESC, vibration_limit DESC) = 1 AS chosen
FROM outcomes
GROUP BY temp_limit, vibration_limit
