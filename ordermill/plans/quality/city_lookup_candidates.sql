SELECT customer_city AS city, count(*) AS row_count,
       count(*) - count(customer_country) AS missing_country_rows,
       count(DISTINCT nullif(customer_country, '')) AS countries,
       CASE countries WHEN 0 THEN 'unknown' WHEN 1 THEN 'add' ELSE 'ambiguous' END AS verdict,
       if(countries = 1, max(customer_country), NULL) AS proposed_country
FROM {{standardised_orders}}
WHERE customer_city <> '' AND customer_city NOT IN (SELECT city FROM city_countries)
GROUP BY customer_city
