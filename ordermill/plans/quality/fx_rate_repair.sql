WITH lines AS (
    SELECT *, fx_rate_loc_to_usd_fxn AS original_rate,
           original_rate > 0 AND original_rate <= 10000 AS is_valid, round(rate, 6) AS quoted
    FROM {{usd_lines}}
),
usual AS (
    SELECT customer_country AS country, day AS rate_date, quoted AS usual_rate
    FROM lines WHERE is_valid AND customer_country IS NOT NULL AND day IS NOT NULL
    GROUP BY customer_country, day, quoted
    QUALIFY row_number() OVER (PARTITION BY customer_country, day
                               ORDER BY count(*) DESC, quoted) = 1
)
SELECT order_uuid,
       CASE WHEN original_rate IS NULL THEN 'missing' WHEN NOT is_valid THEN 'out_of_range'
            WHEN quoted <> usual_rate THEN 'deviant' END AS problem,
       original_rate, usual_rate::DOUBLE AS repaired_rate, rate_date
FROM lines ASOF LEFT JOIN usual ON customer_country = country AND day >= rate_date
WHERE problem IS NOT NULL
