WITH users AS (
    SELECT user_uuid, round(coalesce(sum(margin), 0), 2) AS earned
    FROM {{usd_lines}} WHERE user_uuid IS NOT NULL GROUP BY user_uuid
),
ranked AS (
    SELECT earned,
           ceil(100 * row_number() OVER (ORDER BY earned DESC, user_uuid) / count(*) OVER ())
               ::INT AS percentile
    FROM users
)
SELECT percentile, count(*) AS customers, sum(earned)::DOUBLE AS margin_1_usd,
       min(earned)::DOUBLE AS min_customer_margin_usd,
       (sum(sum(earned)) OVER (ORDER BY percentile))::DOUBLE / nullif(sum(sum(earned)) OVER (), 0)
           AS cumulative_share
FROM ranked
GROUP BY percentile
