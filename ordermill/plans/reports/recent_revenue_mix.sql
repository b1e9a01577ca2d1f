WITH totals AS (
    SELECT order_type, count(DISTINCT user_uuid) AS customers, count(*) AS orders,
           sum(gross) AS part
    FROM {{typed_sales}}
    WHERE day >= (SELECT max(operational_view_date) - INTERVAL 6 MONTH FROM order_lines)
    GROUP BY ALL
)
SELECT * EXCLUDE (part), round(part, 2)::DOUBLE AS gross_bookings_usd,
       round((100 * part / nullif(sum(part) OVER (), 0))::DECIMAL(38, 10), 2)::DOUBLE AS share_pct
FROM totals
