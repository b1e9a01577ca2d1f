SELECT order_uuid, last_status = 'refunded' AS refunded
FROM order_lines
WHERE operational_view_date >= '2024-03-01' AND last_status IS NOT NULL
