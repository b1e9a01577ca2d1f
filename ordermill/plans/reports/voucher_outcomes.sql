SELECT order_month, customer_country, count(*) AS orders,
       count(*) FILTER (last_status = 'redeemed') AS redeemed,
       count(*) FILTER (last_status = 'unredeemed') AS unredeemed,
       count(*) FILTER (last_status = 'refunded') AS refunded,
       count(*) FILTER (last_status = 'expired') AS expired,
       orders - redeemed - unredeemed - refunded - expired AS other_status,
       redeemed / nullif(redeemed + unredeemed + expired, 0) AS redemption_rate,
       coalesce(sum(gross) FILTER (last_status = 'unredeemed'), 0)::DOUBLE AS open_value_usd,
       coalesce(sum(gross) FILTER (last_status = 'expired'), 0)::DOUBLE AS expired_value_usd
FROM {{usd_lines}}
GROUP BY order_month, customer_country
