-- The customer table of "order_lines" on the day given in "settings".
WITH sequenced AS (
    SELECT *, row_number() OVER history AS seq, day - lag(day) OVER history AS gap,
           count(*) OVER (PARTITION BY user_uuid, platform) AS platform_lines,
           last_status <> 'refunded' AS is_sale, (SELECT as_of FROM settings) AS as_of
    FROM {{usd_lines}}
    WHERE user_uuid IS NOT NULL
    WINDOW history AS (PARTITION BY user_uuid ORDER BY day NULLS FIRST, order_uuid NULLS FIRST)
)
SELECT user_uuid, arg_max(customer_city, seq) AS customer_city,
       arg_max(customer_country, seq) AS customer_country,
       first(platform ORDER BY platform_lines DESC, platform NULLS FIRST) AS primary_platform,
       min(day) AS first_order_date, min(order_month) AS cohort_month, max(day) AS last_order_date,
       min(as_of - day) AS days_since_last_order, count(*) AS total_orders,
       count(DISTINCT parent_order_uuid) AS total_sessions,
       first(platform ORDER BY seq) AS first_platform,
       count(DISTINCT platform) > 1 AS is_multi_platform,
       round(sum(gross), 2)::DOUBLE AS gross_bookings_usd,
       round(sum(margin), 2)::DOUBLE AS margin_1_usd, round(sum(vfm), 2)::DOUBLE AS vfm_usd,
       round((avg(gross) FILTER (is_sale))::DECIMAL(38, 9), 2)::DOUBLE AS avg_order_value_usd,
       round((avg((incentive_promo_code IS NOT NULL)::INT) FILTER (is_sale))::DECIMAL(38, 12), 4)
           ::DOUBLE AS promo_usage_rate,
       count(*) FILTER (NOT is_sale) AS total_refunds,
       round((total_refunds / total_orders)::DECIMAL(38, 12), 4)::DOUBLE AS refund_rate,
       count(*) FILTER (gap > 365) AS total_reactivations,
       days_since_last_order <= 365 AS is_active_last_12m,
       CASE WHEN NOT is_active_last_12m THEN 'churned' WHEN max(as_of - day) <= 90 THEN 'new'
            WHEN max(gap) > 365 THEN 'reactivated' ELSE 'regular' END AS customer_segment
FROM sequenced
GROUP BY user_uuid
