WITH RECURSIVE visits AS (
    SELECT DISTINCT user_uuid, unnest(['id ' || lower(user_uuid),
                                       'checkout ' || nullif(parent_order_uuid, '')]) AS tie
    FROM {{standardised_orders}} WHERE user_uuid <> ''
),
links AS (
    SELECT DISTINCT a.user_uuid AS one, b.user_uuid AS other FROM visits a JOIN visits b USING (tie)
),
reach AS (
    FROM links
    UNION
    SELECT reach.one, links.other FROM reach JOIN links ON links.one = reach.other
)
SELECT one AS user_uuid, min(other) AS canonical_user_uuid, count(*) AS cluster_size
FROM reach
GROUP BY one
