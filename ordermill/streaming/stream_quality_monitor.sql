WITH order_lines AS (SELECT * REPLACE (delivery_id AS order_uuid) FROM order_updates),
breakers AS (SELECT DISTINCT order_uuid AS breaker FROM {{financial_rule_violations}})
SELECT to_timestamp(floor(epoch(loaded_at) / 3600) * 3600) AS load_hour, count(*) AS deliveries,
       count(*) FILTER (loaded_at > changed_at + INTERVAL 24 HOUR) AS late_deliveries,
       count(*) FILTER (coalesce(order_uuid, '') = '' OR coalesce(user_uuid, '') = ''
                        OR operational_view_date IS NULL) AS missing_keys,
       count(breaker) AS rule_breakers, missing_keys = 0 AND rule_breakers = 0 AS passed
FROM order_updates LEFT JOIN breakers ON breaker = delivery_id
GROUP BY load_hour
