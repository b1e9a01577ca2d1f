WITH published AS (FROM {{publish_orders}} WHERE user_uuid <> ''),
clusters AS {{customer_identity_clusters}},
by_id AS (WITH order_lines AS (FROM published) FROM {{master_customer}}),
merged AS (
    WITH order_lines AS (
        SELECT p.* REPLACE (canonical_user_uuid AS user_uuid)
        FROM published p JOIN clusters c ON c.user_uuid = p.user_uuid
    )
    FROM {{master_customer}}
)
SELECT name AS customer_segment,
       (SELECT count(*) FROM by_id WHERE by_id.customer_segment = name) AS customers_by_id,
       (SELECT count(*) FROM merged WHERE merged.customer_segment = name) AS customers_merged
FROM (SELECT unnest(['new', 'regular', 'reactivated', 'churned']) AS name)
