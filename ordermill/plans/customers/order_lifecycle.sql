SELECT order_uuid, user_uuid, operational_view_date, gross::DOUBLE AS gross_bookings_usd,
       margin::DOUBLE AS margin_1_usd, vfm::DOUBLE AS vfm_usd,
       lag(day) OVER (PARTITION BY user_uuid ORDER BY day NULLS FIRST, order_uuid NULLS FIRST)
           AS prev_order_date,
       day - prev_order_date AS days_since_prev_order,
       if(prev_order_date IS NULL, 'activation',
          if(days_since_prev_order > 365, 'reactivation', 'retained')) AS order_type
FROM {{usd_lines}}
