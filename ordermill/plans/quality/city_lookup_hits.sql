SELECT city, country, count(*) AS missing_country_rows,
       count(*) FILTER (user_country IS NULL) AS filled_by_city,
       count(*) FILTER (user_country <> country) AS overruled_by_user
FROM {{standardised_orders}}
JOIN city_countries ON city = customer_city
LEFT JOIN {{country_per_user}} USING (user_uuid)
WHERE customer_country IS NULL
GROUP BY ALL
