WITH settings AS (SELECT DATE '2025-03-01' AS as_of)
FROM {{customer_rows}}
