-- The latest version of each updated order.
SELECT DISTINCT ON (order_uuid) *
FROM order_updates
WHERE order_uuid IS NOT NULL
ORDER BY changed_at DESC, delivery_id DESC
