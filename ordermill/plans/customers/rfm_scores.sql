WITH users AS (
    SELECT user_uuid, DATE '2025-03-01' - max(day) AS recency_days,
           count(DISTINCT day) AS frequency,
           round(coalesce(sum(gross), 0), 2)::DOUBLE AS monetary_usd
    FROM {{customer_lines}} WHERE day < DATE '2025-03-01' GROUP BY user_uuid
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary_usd) - 1) // count(*) OVER ())::INT AS m_score
FROM users
