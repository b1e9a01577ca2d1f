SELECT customer_country,
       (row_number() OVER (PARTITION BY customer_country ORDER BY margin_1_usd DESC, user_uuid))
           ::INT AS position,
       user_uuid, total_orders, margin_1_usd, gross_bookings_usd
FROM {{master_customer}}
WHERE margin_1_usd IS NOT NULL
QUALIFY position <= 10
