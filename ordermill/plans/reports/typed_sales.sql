-- Sales with their order type, which is judged among sales only.
SELECT *, lag(day) OVER (PARTITION BY user_uuid ORDER BY day NULLS FIRST, order_uuid NULLS FIRST)
              AS previous_day,
       if(previous_day IS NULL, 'activation',
          if(day - previous_day > 365, 'reactivation', 'retained')) AS order_type
FROM {{usd_lines}}
WHERE last_status <> 'refunded'
