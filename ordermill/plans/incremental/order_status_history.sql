WITH points AS (
    SELECT DISTINCT ON (order_uuid, changed_at) order_uuid, changed_at, last_status
    FROM order_updates WHERE order_uuid IS NOT NULL ORDER BY delivery_id DESC
),
starts AS (
    FROM points
    QUALIFY [last_status] IS DISTINCT FROM
            lag([last_status]) OVER (PARTITION BY order_uuid ORDER BY changed_at)
)
SELECT order_uuid, (row_number() OVER history)::INT AS version, last_status,
       changed_at AS valid_from, lead(changed_at) OVER history AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY order_uuid ORDER BY changed_at)
