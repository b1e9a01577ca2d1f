-- The standardised "raw_rows" with countries filled by user, then by city.
WITH with_latest AS (
    SELECT *, first(customer_country) OVER (
               PARTITION BY user_uuid
               ORDER BY customer_country IS NULL, operational_view_date DESC NULLS LAST,
                        order_uuid DESC NULLS LAST, customer_country DESC) AS latest
    FROM {{standardised_rows}}
)
SELECT r.* EXCLUDE (latest, platform_unknown, platform_raw)
           REPLACE (coalesce(customer_country, if(user_uuid IS NULL, NULL, latest), c.country)
                    AS customer_country),
       r.customer_country IS NULL AS country_was_null, platform_unknown, platform_raw
FROM with_latest r LEFT JOIN city_countries c ON c.city = r.customer_city
