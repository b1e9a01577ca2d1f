WITH versions AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY changed_at NULLS FIRST, delivery_id) AS turn
    FROM (FROM order_lines UNION ALL BY NAME FROM order_updates)
    WHERE order_uuid IS NOT NULL
),
broken AS (
    WITH order_lines AS (SELECT * REPLACE (turn AS order_uuid) FROM versions)
    SELECT order_uuid AS turn, string_agg(rule_id, ',' ORDER BY rule_id) AS broken_rules
    FROM {{financial_rule_violations}} GROUP BY ALL
),
accepted AS (
    SELECT order_uuid, max(turn) AS accepted_turn,
           arg_max(gross_bookings_operational, turn) AS accepted_gross
    FROM versions ANTI JOIN broken USING (turn) GROUP BY ALL
)
SELECT order_uuid, delivery_id, customer_country, last_status, COLUMNS('^fx_|_operational$'),
       broken_rules, list_price_operational - deal_discount_operational AS expected_gross,
       CASE WHEN accepted_turn > turn THEN 'superseded' WHEN accepted_turn < turn THEN 'fell_back'
            ELSE 'missing' END AS outcome,
       accepted_gross
FROM versions JOIN broken USING (turn) LEFT JOIN accepted USING (order_uuid)
