WITH stage_rows AS (
    SELECT 0 AS step, customer_country FROM {{raw_union}}
    UNION ALL SELECT 1, customer_country FROM {{typed_orders}}
    UNION ALL SELECT 2, customer_country FROM {{standardised_orders}}
    UNION ALL SELECT 3, customer_country FROM {{country_backfill}}
    UNION ALL SELECT unnest([4, 5]), customer_country FROM {{deduped_orders}}
),
stages (step, stage, built_in_run) AS (
    VALUES (0, 'raw_union', 1), (1, 'typed', 1), (2, 'standardised', 1),
           (3, 'clean', 2), (4, 'deduped', 2), (5, 'published', 2)
)
SELECT s.step, stage, built_in_run, count(r.step) AS row_count,
       count(r.step) - count(customer_country) AS null_countries
FROM stages s LEFT JOIN stage_rows r ON r.step = s.step
GROUP BY ALL
