SELECT grouping(order_year, customer_country, platform)::INT AS totalled, order_year,
       customer_country, platform, count(*) AS orders, count(DISTINCT user_uuid) AS customers,
       sum(gross)::DOUBLE AS gross_bookings_usd, sum(margin)::DOUBLE AS margin_1_usd,
       sum(vfm)::DOUBLE AS vfm_usd, margin_1_usd / nullif(gross_bookings_usd, 0) AS margin_rate
FROM (SELECT *, year(day)::INT AS order_year FROM {{usd_lines}})
GROUP BY CUBE (order_year, customer_country, platform)
HAVING count(*) > 0
