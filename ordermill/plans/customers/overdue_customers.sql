WITH lines AS (
    SELECT *, nullif(day - lag(day) OVER (PARTITION BY user_uuid ORDER BY day), 0) AS gap
    FROM {{customer_lines}} WHERE day < DATE '2025-03-01'
)
SELECT user_uuid, count(DISTINCT day) AS order_days, median(gap) AS median_gap_days,
       DATE '2025-03-01' - max(day) AS days_since_last_order, max(day) + 366 AS churn_date,
       round(coalesce(sum(margin), 0), 2)::DOUBLE AS margin_1_usd
FROM lines
GROUP BY user_uuid
HAVING order_days >= 3 AND days_since_last_order > 2 * median_gap_days
   AND days_since_last_order <= 365
