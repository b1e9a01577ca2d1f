WITH standardised AS {{standardised_orders}}
SELECT 'platform' AS field, platform AS field_value, platform_unknown, count(*) AS row_count
FROM standardised GROUP BY platform, platform_unknown
UNION ALL
SELECT 'last_status', last_status, NULL, count(*) FROM standardised GROUP BY last_status
