SELECT coalesce(nullif(parent_order_uuid, ''), order_uuid) AS checkout_id,
       min(user_uuid) AS user_uuid, min(day) AS checkout_date, count(*) AS line_count,
       count(*) FILTER (last_status = 'refunded') AS refunded_lines,
       CASE refunded_lines WHEN 0 THEN 'none' WHEN line_count THEN 'full' ELSE 'partial' END
           AS refund_state,
       count(incentive_promo_code) > 0 AS has_promo,
       round(sum(gross), 2)::DOUBLE AS gross_bookings_usd,
       round(sum(margin), 2)::DOUBLE AS margin_1_usd
FROM {{usd_lines}}
GROUP BY checkout_id
