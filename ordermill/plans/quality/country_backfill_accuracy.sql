WITH known AS (
    SELECT user_uuid, operational_view_date AS day, order_uuid, customer_city, customer_country
    FROM {{standardised_orders}} WHERE customer_country IS NOT NULL
),
days AS (
    SELECT user_uuid, day,
           first(customer_country ORDER BY order_uuid DESC NULLS LAST, customer_country DESC)
               AS country,
           row_number() OVER (PARTITION BY user_uuid ORDER BY day DESC NULLS LAST) AS recency
    FROM known GROUP BY user_uuid, day
),
guesses AS (
    SELECT k.customer_country AS truth, c.country AS by_city,
           if(k.day IS NOT DISTINCT FROM newest.day, second.country, newest.country) AS by_user
    FROM known k
    LEFT JOIN days newest ON newest.user_uuid = k.user_uuid AND newest.recency = 1
    LEFT JOIN days second ON second.user_uuid = k.user_uuid AND second.recency = 2
    LEFT JOIN city_countries c ON c.city = k.customer_city
),
scores (rule, tested_rows, answered_rows, correct_rows) AS (
    SELECT 'user', count(*), count(by_user), count(*) FILTER (by_user = truth) FROM guesses
    UNION ALL
    SELECT 'city', count(*), count(by_city), count(*) FILTER (by_city = truth) FROM guesses
)
SELECT *, answered_rows / nullif(tested_rows, 0) AS coverage,
       correct_rows / nullif(answered_rows, 0) AS accuracy
FROM scores
