WITH clean AS {{country_backfill}},
order_lines AS (
    SELECT * REPLACE (abs(gross_bookings_operational) AS gross_bookings_operational)
    FROM {{publish_orders}}
),
findings AS {{financial_rule_violations}},
counts AS (
    SELECT check_id, violations AS violations_before, status AS status_before,
           CASE WHEN check_id = 'S1' THEN (SELECT count(*) FROM orders_2024_2025)
                WHEN check_id = 'S5' THEN (SELECT count(*) - count(DISTINCT order_uuid) FROM clean)
                WHEN check_id = 'S7a' THEN (SELECT count(DISTINCT user_uuid) FROM order_lines)
                WHEN check_id LIKE 'F%'
                    THEN (SELECT count(*) FROM findings WHERE rule_id = check_id)
                ELSE violations END AS violations_after
    FROM {{quality_dashboard}}
)
SELECT *, if(violations_after = 0, '✓ PASS', '✗ FAIL') AS status_after FROM counts
