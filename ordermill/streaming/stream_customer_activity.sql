SELECT user_uuid, min(operational_view_date) AS first_order_date,
       max(operational_view_date) AS last_order_date, count(DISTINCT order_uuid) AS orders,
       count(DISTINCT parent_order_uuid) AS sessions,
       count(DISTINCT order_uuid) FILTER (last_status = 'refunded') AS refunded_orders,
       max(changed_at) AS last_changed_at,
       arg_max(platform, (changed_at, delivery_id)) AS last_platform
FROM order_updates
WHERE user_uuid IS NOT NULL AND order_uuid IS NOT NULL
GROUP BY user_uuid
