SELECT DISTINCT * EXCLUDE (delivery_id, loaded_at)
FROM order_updates
WHERE order_uuid IS NOT NULL
