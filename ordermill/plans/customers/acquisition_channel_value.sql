WITH lines AS (
    SELECT *, first(day) OVER history AS first_day, first(platform) OVER history AS first_platform,
           first(incentive_promo_code IS NOT NULL) OVER history AS won_by_promo
    FROM {{customer_lines}}
    WINDOW history AS (PARTITION BY user_uuid ORDER BY day, order_uuid)
)
SELECT year(first_day)::INT AS cohort_year, first_platform, won_by_promo,
       count(DISTINCT user_uuid) AS customers,
       count(DISTINCT user_uuid) FILTER (day > first_day) / customers AS repeat_rate,
       count(*) / customers AS orders_per_customer,
       coalesce(sum(gross), 0)::DOUBLE / customers AS gross_per_customer_usd,
       coalesce(sum(margin), 0)::DOUBLE / customers AS margin_per_customer_usd
FROM lines
WHERE day <= first_day + 364 AND first_day + 364 < DATE '2025-03-01'
GROUP BY cohort_year, first_platform, won_by_promo
