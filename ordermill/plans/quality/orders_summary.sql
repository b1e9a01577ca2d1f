SELECT count(*) AS total_rows, count(DISTINCT user_uuid) AS distinct_users,
       count(DISTINCT order_uuid) AS distinct_orders, min(day) AS min_date, max(day) AS max_date,
       total_rows - count(customer_country) AS null_country,
       total_rows - count(platform) AS null_platform
FROM {{usd_lines}}
