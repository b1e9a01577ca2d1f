WITH clean AS {{country_backfill}},
order_lines AS {{publish_orders}},
customers AS {{master_customer}},
findings AS {{financial_rule_violations}},
counts (check_id, violations) AS (
    SELECT 'S1', count(*) - count(source_file) FROM clean
    UNION ALL SELECT 'S2', count(*) - (SELECT count(*) FROM clean
                                       WHERE COLUMNS('^fx_|_operational$') IS NOT NULL) FROM clean
    UNION ALL SELECT 'S3', count(platform_raw) - count(platform) FROM clean
    UNION ALL SELECT 'S4', count(*) - count(customer_country) FROM clean
    UNION ALL SELECT 'S5', count(*) - count(DISTINCT order_uuid) FROM order_lines
    UNION ALL SELECT 'S6', count(*) - count(platform) FROM order_lines
    UNION ALL SELECT 'S7a', count(*) - count(DISTINCT user_uuid) FROM customers
    UNION ALL SELECT 'S7b', count(*) - count(customer_segment) FROM customers
    UNION ALL SELECT printf('F%02d', n), (SELECT count(*) FROM findings WHERE rule_id[2:]::INT = n)
              FROM range(1, 12) AS rules (n)
),
names (check_id, check_name) AS (
    VALUES ('S1', 'Raw row has no lineage tag'),
           ('S2', 'Typed row lacks a number'),
           ('S3', 'Standardised row names an unrecognised platform'),
           ('S4', 'Clean row has no country even after filling'),
           ('S5', 'Published order id is repeated or missing'),
           ('S6', 'Published order has no platform'),
           ('S7a', 'Customer is listed twice'),
           ('S7b', 'Customer has no segment'),
           ('F01', 'Exchange rate is implausible'),
           ('F02', 'Rate or an amount is missing'),
           ('F03', 'List price is below zero'),
           ('F04', 'Discount is below zero'),
           ('F05', 'Discount is above the list price'),
           ('F06', 'Amount paid is not list price less discount'),
           ('F07', 'Refund pays nothing back'),
           ('F08', 'Sale pays money back'),
           ('F09', 'Refund still earns a margin'),
           ('F10', 'Margin is above the amount paid'),
           ('F11', 'Merchant share is above the margin')
)
SELECT *, if(violations = 0, '✓ PASS', '✗ FAIL') AS status FROM names JOIN counts USING (check_id)
