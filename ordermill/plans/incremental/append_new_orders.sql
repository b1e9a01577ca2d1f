SELECT * EXCLUDE (delivery_id, loaded_at, changed_at), 'incremental' AS source_file
FROM order_updates
WHERE order_uuid IS NOT NULL AND order_uuid NOT IN (SELECT order_uuid FROM order_lines)
QUALIFY row_number() OVER (PARTITION BY order_uuid
                           ORDER BY loaded_at, operational_view_date NULLS FIRST, delivery_id) = 1
UNION ALL BY NAME
FROM order_lines
