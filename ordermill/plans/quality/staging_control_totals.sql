WITH entries AS (
    (WITH order_lines AS {{typed_orders}}
     SELECT source_file, order_month, gross, false AS is_published FROM {{usd_lines}})
    UNION ALL
    (WITH order_lines AS {{publish_orders}}
     SELECT source_file, order_month, gross, true FROM {{usd_lines}})
)
SELECT source_file, order_month, count(*) FILTER (NOT is_published) AS delivered_rows,
       count(*) FILTER (is_published) AS published_rows,
       delivered_rows - published_rows AS removed_rows,
       round(coalesce(sum(gross) FILTER (NOT is_published), 0), 2)::DOUBLE AS delivered_gross_usd,
       round(coalesce(sum(gross) FILTER (is_published), 0), 2)::DOUBLE AS published_gross_usd,
       round(coalesce(sum(if(is_published, -gross, gross)), 0), 2)::DOUBLE AS removed_gross_usd
FROM entries
GROUP BY source_file, order_month
