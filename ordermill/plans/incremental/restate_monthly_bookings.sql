WITH merged AS {{upsert_order_updates}},
states AS (
    SELECT *, false AS is_after FROM {{usd_lines}}
    UNION ALL BY NAME
    FROM (WITH order_lines AS (FROM merged) SELECT *, true AS is_after FROM {{usd_lines}})
)
SELECT order_month, count(*) FILTER (NOT is_after) AS orders_before,
       count(*) FILTER (is_after) AS orders_after,
       count(*) FILTER (NOT is_after AND s.last_status = 'refunded') AS refunds_before,
       count(*) FILTER (is_after AND s.last_status = 'refunded') AS refunds_after,
       coalesce(sum(gross) FILTER (NOT is_after), 0)::DOUBLE AS gross_before_usd,
       coalesce(sum(gross) FILTER (is_after), 0)::DOUBLE AS gross_after_usd,
       bool_or(m.merge_action <> 'unchanged') AS is_restated
FROM states s JOIN merged m USING (order_uuid)
GROUP BY order_month
