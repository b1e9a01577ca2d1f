WITH per_customer AS (
    SELECT coalesce('user ' || user_uuid,
                    'checkout ' || coalesce(nullif(parent_order_uuid, ''), order_uuid)) AS unit,
           platform, count(*)::DOUBLE AS orders, count(DISTINCT user_uuid) AS customers,
           coalesce(sum(gross), 0)::DOUBLE AS gross, coalesce(sum(margin), 0)::DOUBLE AS margin
    FROM {{usd_lines}}
    WHERE platform IN ('app', 'web') AND last_status <> 'refunded'
    GROUP BY ALL
),
fractions AS (
    SELECT unit, platform,
           unnest(['avg_order_value_usd', 'purchase_frequency', 'gross_profit_per_customer_usd'])
               AS metric,
           unnest([gross, orders, margin]) AS y, unnest([orders, customers, customers]) AS x
    FROM per_customer
),
ratios AS (
    SELECT metric, platform, fsum(y) / sum(x) AS ratio, sum(x) AS size FROM fractions GROUP BY ALL
),
influences AS (
    SELECT metric, unit, sum(if(platform = 'app', 1, -1) * (y - ratio * x) / size) ** 2 AS part
    FROM fractions JOIN ratios USING (metric, platform) GROUP BY ALL
),
gaps AS (
    SELECT metric, max(ratio) FILTER (platform = 'app') AS app_value,
           max(ratio) FILTER (platform = 'web') AS web_value, app_value - web_value AS difference
    FROM ratios GROUP BY metric
)
SELECT metric, app_value, web_value, difference,
       sqrt(fsum(part) FILTER (difference IS NOT NULL)) AS standard_error,
       max(part) / nullif(standard_error ** 2, 0) AS top_customer_weight,
       abs(difference) > 1.96 * standard_error AS is_significant
FROM gaps JOIN influences USING (metric)
GROUP BY metric, app_value, web_value, difference
