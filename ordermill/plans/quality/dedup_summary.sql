WITH copies AS (SELECT order_uuid, count(*) AS n FROM {{standardised_orders}} GROUP BY ALL),
stages AS (
    SELECT unnest(['before dedup', 'after dedup']) AS stage,
           unnest([coalesce(sum(n), 0)::BIGINT, count(*)]) AS total_rows,
           count(order_uuid) AS distinct_orders
    FROM copies
)
SELECT *, total_rows - distinct_orders AS duplicates_removed FROM stages
