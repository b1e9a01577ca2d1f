WITH counts AS (
    SELECT customer_country, operational_view_date AS order_date, count(*) AS n FROM order_lines
    WHERE customer_country IS NOT NULL AND operational_view_date IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT customer_country,
           unnest((SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)
                   FROM counts))::DATE AS order_date
    FROM (SELECT DISTINCT customer_country FROM counts)
),
days AS (
    SELECT customer_country, order_date, coalesce(n, 0) AS orders,
           list(orders) OVER (PARTITION BY customer_country ORDER BY order_date
                              ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline
    FROM calendar LEFT JOIN counts USING (customer_country, order_date)
)
SELECT * EXCLUDE (baseline), list_avg(baseline) AS baseline_mean,
       list_stddev_samp(baseline) AS baseline_stddev,
       (orders - baseline_mean) / nullif(baseline_stddev, 0) AS z_score,
       abs(orders - baseline_mean) > 3 * baseline_stddev + 1e-9 AS is_anomaly
FROM days
WHERE len(baseline) = 28
