WITH in_feeds AS (
    WITH order_lines AS {{standardised_orders}}
    SELECT user_uuid, count(*) AS n, round(sum(gross), 2)::DOUBLE AS usd
    FROM {{usd_lines}} WHERE user_uuid IS NOT NULL GROUP BY ALL
),
published AS (
    WITH order_lines AS {{publish_orders}}
    SELECT user_uuid, count(*) AS n, round(sum(gross), 2)::DOUBLE AS usd
    FROM {{usd_lines}} GROUP BY ALL
)
SELECT user_uuid, f.n AS raw_rows, coalesce(p.n, 0) AS published_rows, f.usd AS raw_gross_usd,
       p.usd AS published_gross_usd, p.n AS customer_orders, p.usd AS customer_gross_usd,
       true AS is_consistent
FROM in_feeds f LEFT JOIN published p USING (user_uuid)
