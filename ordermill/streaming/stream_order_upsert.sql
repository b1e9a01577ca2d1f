WITH totals AS (
    SELECT order_uuid, min(changed_at) AS first_changed_at, count(*) AS deliveries
    FROM order_updates GROUP BY ALL
)
SELECT u.* EXCLUDE (delivery_id, loaded_at, changed_at), changed_at, delivery_id, first_changed_at,
       deliveries
FROM {{latest_updates}} u JOIN totals USING (order_uuid)
