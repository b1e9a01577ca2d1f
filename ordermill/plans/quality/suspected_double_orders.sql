SELECT user_uuid, operational_view_date, list_price_operational, gross_bookings_operational,
       count(DISTINCT coalesce(nullif(parent_order_uuid, ''), order_uuid)) AS checkouts,
       count(*) AS line_count, min(order_uuid) AS first_order_uuid,
       max(order_uuid) AS last_order_uuid
FROM order_lines
WHERE user_uuid <> '' AND operational_view_date IS NOT NULL AND last_status <> 'refunded'
  AND gross_bookings_operational > 0
GROUP BY ALL
HAVING checkouts > 1
