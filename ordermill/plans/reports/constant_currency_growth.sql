WITH months AS (
    SELECT customer_country, order_month, sum(gross_bookings_operational) AS gross_local,
           sum(gross)::DOUBLE AS gross_usd
    FROM {{usd_lines}}
    WHERE day IS NOT NULL AND customer_country <> '' AND last_status <> 'refunded'
      AND gross_bookings_operational > 0
      AND fx_rate_loc_to_usd_fxn > 0 AND fx_rate_loc_to_usd_fxn <= 10000
    GROUP BY ALL
)
SELECT m.*, p.gross_usd AS prior_gross_usd,
       m.gross_local * p.gross_usd / p.gross_local AS constant_currency_usd,
       m.gross_usd / p.gross_usd AS reported_growth_factor,
       constant_currency_usd / p.gross_usd AS constant_growth_factor
FROM months m
LEFT JOIN months p ON p.customer_country = m.customer_country
                  AND p.order_month = m.order_month - INTERVAL 12 MONTH
