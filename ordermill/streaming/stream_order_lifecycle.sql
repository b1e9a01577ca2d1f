WITH new_orders AS (
    SELECT DISTINCT ON (order_uuid) order_uuid, user_uuid, operational_view_date, true AS is_new
    FROM order_updates
    WHERE order_uuid IS NOT NULL AND order_uuid NOT IN (SELECT order_uuid FROM order_lines)
    ORDER BY changed_at, delivery_id
),
sequenced AS (
    SELECT *, lag(operational_view_date) OVER (
                  PARTITION BY user_uuid ORDER BY operational_view_date, order_uuid) AS previous_day
    FROM (FROM new_orders UNION ALL BY NAME FROM order_lines)
    WHERE user_uuid IS NOT NULL AND operational_view_date IS NOT NULL
)
SELECT order_uuid, user_uuid, operational_view_date, previous_day AS prev_order_date,
       if(previous_day IS NULL, 'activation',
          if(operational_view_date - previous_day > 365, 'reactivation', 'retained')) AS order_type
FROM sequenced
WHERE is_new
