WITH sales AS (
    SELECT order_uuid, customer_country, round(gross, 2) AS usd
    FROM {{usd_lines}}
    WHERE last_status <> 'refunded' AND gross_bookings_operational > 0
      AND fx_rate_loc_to_usd_fxn > 0
),
quartiles AS (
    SELECT customer_country AS country, list(usd ORDER BY usd)[ceil(count(*) / 4)::INT] AS q1,
           list(usd ORDER BY usd)[ceil(3 * count(*) / 4)::INT] AS q3, q3 + 5 * (q3 - q1) AS bound
    FROM sales GROUP BY customer_country
)
SELECT order_uuid, customer_country, usd::DOUBLE AS gross_bookings_usd, q1::DOUBLE AS q1_usd,
       q3::DOUBLE AS q3_usd, bound::DOUBLE AS limit_usd
FROM sales JOIN quartiles ON customer_country IS NOT DISTINCT FROM country
WHERE usd > bound
