SELECT r.* EXCLUDE (platform_unknown, platform_raw)
           REPLACE (coalesce(r.customer_country, c.country) AS customer_country),
       r.customer_country IS NULL AS country_was_null, platform_unknown, platform_raw
FROM {{standardised_orders}} r LEFT JOIN city_countries c ON c.city = r.customer_city
WHERE order_uuid <> '' AND operational_view_date IS NOT NULL
