WITH order_lines AS {{publish_orders}},
objects (object_name, object_type, counts) AS (
    SELECT 'orders', 'table', to_json(n)
    FROM (SELECT count(*) AS whole, count(COLUMNS(*)) FROM order_lines) n
    UNION ALL SELECT 'master_customer', 'table', to_json(n)
    FROM (SELECT count(*) AS whole, count(COLUMNS(*)) FROM {{master_customer}}) n
    UNION ALL SELECT 'monthly_revenue_mix', 'view', to_json(n)
    FROM (SELECT count(*) AS whole, count(COLUMNS(*)) FROM {{monthly_revenue_mix}}) n
    UNION ALL SELECT 'recent_revenue_mix', 'view', to_json(n)
    FROM (SELECT count(*) AS whole, count(COLUMNS(*)) FROM {{recent_revenue_mix}}) n
),
subjects AS (SELECT *, unnest(json_keys(counts)) AS subject FROM objects)
SELECT object_name, object_type, nullif(subject, 'whole') AS column_name, description,
       (counts ->> subject)::BIGINT AS filled_rows
FROM subjects
LEFT JOIN {{current_notes}} notes
       ON object_type = 'table' AND table_name = object_name
      AND notes.column_name IS NOT DISTINCT FROM nullif(subject, 'whole')
