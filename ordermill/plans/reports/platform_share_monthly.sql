WITH totals AS (
    SELECT order_month, platform, count(*) AS orders, count(DISTINCT user_uuid) AS customers,
           sum(gross) AS part
    FROM {{usd_lines}} WHERE last_status <> 'refunded' GROUP BY ALL
)
SELECT * EXCLUDE (part), round(part, 2)::DOUBLE AS gross_bookings_usd,
       round((100 * part / nullif(sum(part) OVER (PARTITION BY order_month), 0))
                 ::DECIMAL(38, 10), 2)::DOUBLE AS share_pct
FROM totals
