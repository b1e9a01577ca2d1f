(SELECT 'monthly' AS report, order_month, count(*) AS order_types,
        round(sum(share_pct), 1) AS total_share
 FROM {{monthly_revenue_mix}} GROUP BY order_month ORDER BY order_month DESC NULLS LAST LIMIT 10)
UNION ALL
SELECT 'recent', NULL, count(*), round(sum(share_pct), 1) FROM {{recent_revenue_mix}}
