WITH lines AS (
    SELECT *, min(order_month) OVER (PARTITION BY user_uuid) AS cohort_month,
           date_diff('month', cohort_month, order_month) AS period
    FROM {{customer_lines}}
),
sizes AS (
    SELECT cohort_month, count(DISTINCT user_uuid) AS cohort_size,
           date_diff('month', cohort_month, (SELECT max(order_month) FROM lines)) AS age
    FROM lines GROUP BY cohort_month
),
periods AS (
    SELECT cohort_month, period, cohort_size, coalesce(sum(gross), 0) AS gross,
           coalesce(sum(margin), 0) AS margin
    FROM (SELECT *, unnest(generate_series(0, age)) AS period FROM sizes)
    LEFT JOIN lines USING (cohort_month, period)
    GROUP BY ALL
)
SELECT cohort_month, period::INT AS period, cohort_size, gross::DOUBLE AS gross_bookings_usd,
       margin::DOUBLE AS margin_1_usd,
       (sum(gross) OVER so_far)::DOUBLE / cohort_size AS cumulative_gross_per_customer_usd,
       (sum(margin) OVER so_far)::DOUBLE / cohort_size AS cumulative_margin_per_customer_usd
FROM periods
WINDOW so_far AS (PARTITION BY cohort_month ORDER BY period)
