WITH lines AS {{usd_lines}},
calendar AS (
    SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE
               AS order_month
    FROM lines
),
months AS (
    SELECT order_month, count(order_uuid) AS orders, count(DISTINCT user_uuid) AS customers,
           coalesce(sum(gross), 0)::DOUBLE AS gross_bookings_usd
    FROM calendar LEFT JOIN lines USING (order_month) GROUP BY ALL
)
SELECT *, lag(orders) OVER by_month AS prev_orders, lag(customers) OVER by_month AS prev_customers,
       lag(gross_bookings_usd) OVER by_month AS prev_gross_bookings_usd,
       100 * (orders - prev_orders) / nullif(prev_orders, 0) AS orders_change_pct,
       100 * (customers - prev_customers) / nullif(prev_customers, 0) AS customers_change_pct,
       100 * (gross_bookings_usd - prev_gross_bookings_usd)
           / nullif(abs(prev_gross_bookings_usd), 0) AS gross_change_pct
FROM months
WINDOW by_month AS (ORDER BY order_month)
