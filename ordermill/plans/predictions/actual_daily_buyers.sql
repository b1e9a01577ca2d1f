WITH horizon AS (
    SELECT DISTINCT customer_country, DATE '2025-02-01' + unnest(range(28))::INT AS day
    FROM {{customer_lines}} AS past WHERE past.day < '2025-02-01' AND customer_country IS NOT NULL
)
SELECT customer_country, day AS forecast_date, count(DISTINCT user_uuid) AS actual_customers
FROM horizon LEFT JOIN {{customer_lines}} USING (customer_country, day)
GROUP BY ALL
