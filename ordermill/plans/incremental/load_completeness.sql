WITH first_loads AS (
    SELECT DISTINCT ON (order_uuid) loaded_at::DATE - operational_view_date AS days_to_load
    FROM order_updates
    WHERE order_uuid IS NOT NULL AND order_uuid NOT IN (SELECT order_uuid FROM order_lines)
    ORDER BY loaded_at, operational_view_date NULLS FIRST, delivery_id
)
SELECT days_to_load, count(*) AS orders,
       sum(count(*)) OVER (ORDER BY days_to_load) / sum(count(*)) OVER () AS loaded_share
FROM first_loads
WHERE days_to_load IS NOT NULL
GROUP BY days_to_load
