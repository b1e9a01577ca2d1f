WITH loads AS (SELECT *, date_trunc('month', loaded_at)::DATE AS loaded_in FROM order_updates),
readings AS (SELECT loaded_in AS load_month FROM loads UNION SELECT NULL),
versions AS (FROM order_lines UNION ALL BY NAME FROM loads WHERE order_uuid IS NOT NULL),
states AS MATERIALIZED (
    SELECT DISTINCT ON (load_month, order_uuid) * RENAME (load_month AS state_of)
    FROM readings JOIN versions ON loaded_in IS NULL OR loaded_in <= load_month
    ORDER BY changed_at DESC NULLS LAST, delivery_id DESC
)
FROM readings, LATERAL (
    WITH order_lines AS (FROM states WHERE state_of IS NOT DISTINCT FROM load_month)
    SELECT 'monthly' AS report, * FROM {{monthly_revenue_mix}}
    UNION ALL
    SELECT 'recent', NULL, * FROM {{recent_revenue_mix}}
)
