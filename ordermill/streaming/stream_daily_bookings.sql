WITH order_lines AS {{latest_updates}}
SELECT operational_view_date, customer_country, count(*) AS orders,
       count(*) FILTER (last_status = 'refunded') AS refunds,
       round(coalesce(sum(gross), 0), 2)::DOUBLE AS gross_bookings_usd,
       round(coalesce(sum(margin), 0), 2)::DOUBLE AS margin_1_usd
FROM {{usd_lines}}
GROUP BY ALL
