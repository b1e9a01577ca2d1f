WITH features AS (
    SELECT user_uuid, ln(1 + (DATE '2025-03-01' - max(day))) AS recency_z,
           ln(1 + count(*)) AS orders_z, ln(1 + greatest(sum(gross), 0)) AS spend_z
    FROM {{customer_lines}} WHERE day < '2025-03-01' GROUP BY user_uuid
)
SELECT user_uuid, (COLUMNS('_z') - avg(COLUMNS('_z')) OVER ()) / stddev_pop(COLUMNS('_z')) OVER ()
FROM features
