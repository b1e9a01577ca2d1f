WITH totals AS (
    SELECT order_month, order_type, count(DISTINCT user_uuid) AS customers, count(*) AS orders,
           sum(gross) AS part
    FROM {{typed_sales}} GROUP BY ALL
)
SELECT * EXCLUDE (part), round(part, 2)::DOUBLE AS gross_bookings_usd,
       round((100 * part / nullif(sum(part) OVER (PARTITION BY order_month), 0))
                 ::DECIMAL(38, 10), 2)::DOUBLE AS share_pct
FROM totals
