SELECT DISTINCT ON (user_uuid) user_uuid, customer_country AS user_country
FROM {{standardised_orders}}
WHERE user_uuid IS NOT NULL AND customer_country IS NOT NULL
ORDER BY operational_view_date DESC NULLS LAST, order_uuid DESC NULLS LAST, customer_country DESC
