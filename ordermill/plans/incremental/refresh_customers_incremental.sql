WITH merged AS {{upsert_order_updates}},
settings AS (SELECT DATE '2025-06-01' AS as_of)
FROM (WITH order_lines AS (FROM merged) FROM {{customer_rows}})
