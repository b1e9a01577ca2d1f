WITH users AS (
    SELECT first(platform ORDER BY day, order_uuid) AS first_platform,
           list(DISTINCT day ORDER BY day) AS days,
           coalesce(days[2], DATE '2025-03-01') - days[1] AS duration_days
    FROM {{customer_lines}} WHERE day < DATE '2025-03-01' GROUP BY user_uuid
),
risks AS (
    SELECT *, count(*) OVER (PARTITION BY first_platform ORDER BY duration_days DESC) AS at_risk
    FROM users
),
steps AS (
    SELECT first_platform, duration_days, at_risk, count(*) AS repurchased
    FROM risks WHERE len(days) > 1 GROUP BY ALL
)
SELECT *, product(1 - repurchased / at_risk)
              OVER (PARTITION BY first_platform ORDER BY duration_days) AS survival
FROM steps
