WITH lines AS (
    SELECT *, min(order_month) OVER (PARTITION BY user_uuid) AS cohort_month FROM {{customer_lines}}
),
sizes AS (SELECT cohort_month, count(DISTINCT user_uuid) AS cohort_size FROM lines GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS period, cohort_size,
       count(DISTINCT user_uuid) AS active_customers,
       round((active_customers / cohort_size)::DECIMAL(38, 12), 4)::DOUBLE AS retention_rate
FROM lines JOIN sizes USING (cohort_month)
GROUP BY cohort_month, period, cohort_size
