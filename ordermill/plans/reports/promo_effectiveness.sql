WITH gaps AS (
    SELECT order_uuid, row_number() OVER history = 1 AS is_first, day - lag(day) OVER history AS gap
    FROM {{customer_lines}}
    WINDOW history AS (PARTITION BY user_uuid ORDER BY day, order_uuid)
)
SELECT incentive_promo_code, count(*) AS orders, count(DISTINCT user_uuid) AS customers,
       count(*) FILTER (last_status = 'refunded') / count(*) AS refund_rate,
       count(*) FILTER (is_first) AS activations, count(*) FILTER (gap > 365) AS reactivations,
       sum(discount)::DOUBLE AS discount_usd, sum(gross)::DOUBLE AS gross_bookings_usd,
       sum(margin)::DOUBLE AS margin_1_usd
FROM {{usd_lines}} LEFT JOIN gaps USING (order_uuid)
GROUP BY incentive_promo_code
