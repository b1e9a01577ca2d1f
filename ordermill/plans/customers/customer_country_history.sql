WITH days AS (
    SELECT user_uuid, day, arg_max(customer_country, order_uuid) AS country
    FROM {{customer_lines}} WHERE customer_country <> '' GROUP BY ALL
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY user_uuid ORDER BY day)
              - row_number() OVER (PARTITION BY user_uuid, country ORDER BY day) AS island
    FROM days
),
periods AS (
    SELECT user_uuid, country, island, min(day) AS valid_from, count(*) AS order_days
    FROM islands GROUP BY ALL
)
SELECT user_uuid, (row_number() OVER history)::INT AS version, country AS customer_country,
       valid_from, lead(valid_from) OVER history AS valid_to, order_days
FROM periods
WINDOW history AS (PARTITION BY user_uuid ORDER BY valid_from)
