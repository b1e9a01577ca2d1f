SELECT (SELECT count(DISTINCT user_uuid) FROM {{raw_union}}) AS raw_users,
       (SELECT count(DISTINCT user_uuid) FROM {{standardised_orders}}) AS trimmed_users,
       count(DISTINCT user_uuid) AS published_users, published_users AS customer_rows,
       count(order_uuid) - count(DISTINCT order_uuid) AS duplicate_orders,
       count(DISTINCT lower(user_uuid)) AS case_folded_users,
       100 * (customer_rows - case_folded_users) / nullif(case_folded_users, 0) AS inflation_pct
FROM {{publish_orders}}
