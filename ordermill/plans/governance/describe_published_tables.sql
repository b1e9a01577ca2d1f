WITH subjects AS (
    SELECT 'orders' AS table_name, column_name FROM (DESCRIBE order_lines)
    UNION ALL SELECT 'master_customer', column_name FROM (DESCRIBE FROM {{master_customer}})
    UNION ALL SELECT unnest(['orders', 'master_customer']), NULL
)
SELECT s.*, n.description
FROM subjects s
LEFT JOIN {{current_notes}} n
       ON n.table_name = s.table_name AND n.column_name IS NOT DISTINCT FROM s.column_name
