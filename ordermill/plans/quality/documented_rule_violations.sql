WITH lines AS (
    SELECT order_uuid, operational_view_date AS day, user_uuid, parent_order_uuid AS parent,
           last_status, platform, customer_country, source_file,
           count(*) OVER (PARTITION BY parent_order_uuid) AS checkout_lines
    FROM order_lines
)
SELECT order_uuid, rule_name, failing_value
FROM lines, LATERAL (VALUES
    ('missing_date', NULL, day IS NULL),
    ('missing_user', user_uuid, coalesce(user_uuid, '') = ''),
    ('missing_parent', parent, coalesce(parent, '') = ''),
    ('status_value', last_status,
     coalesce(last_status, '') NOT IN ('redeemed', 'unredeemed', 'refunded', 'expired')),
    ('platform_value', platform, platform NOT IN ('app', 'web', 'touch')),
    ('country_code', customer_country, NOT regexp_full_match(customer_country, '[A-Z][A-Z]')),
    ('single_line_parent', parent, checkout_lines = 1 AND parent NOT IN ('', order_uuid)),
    ('source_value', source_file, source_file NOT IN ('historical', '2024_2025')),
    ('source_period', day::VARCHAR,
     source_file = 'historical' AND day NOT BETWEEN '2021-01-01' AND '2023-06-30'
     OR source_file = '2024_2025' AND day NOT BETWEEN '2023-07-01' AND '2025-02-28')
) AS rules (rule_name, failing_value, is_broken)
WHERE is_broken
