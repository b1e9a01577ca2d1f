SELECT platform, count(*) AS orders, count(DISTINCT user_uuid) AS customers,
       sum(gross)::DOUBLE / orders AS avg_order_value_usd,
       orders / nullif(customers, 0) AS purchase_frequency,
       sum(margin)::DOUBLE / nullif(customers, 0) AS gross_profit_per_customer_usd
FROM {{usd_lines}}
WHERE platform IN ('app', 'web') AND last_status <> 'refunded'
GROUP BY platform
