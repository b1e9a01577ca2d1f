WITH days AS (
    SELECT user_uuid, day, arg_min(platform, order_uuid) AS to_platform,
           lag(to_platform) OVER (PARTITION BY user_uuid ORDER BY day) AS from_platform
    FROM {{customer_lines}} WHERE platform IS NOT NULL GROUP BY user_uuid, day
),
counted AS (
    SELECT year(day)::INT AS order_year, from_platform, to_platform, count(*) AS moves,
           count(DISTINCT user_uuid) AS customers
    FROM days WHERE from_platform IS NOT NULL GROUP BY ALL
)
SELECT *, moves / sum(moves) OVER (PARTITION BY order_year, from_platform) AS share FROM counted
