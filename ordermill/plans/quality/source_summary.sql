WITH delivered AS (
    SELECT source_file, count(*) AS row_count, min(operational_view_date) AS min_date,
           max(operational_view_date) AS max_date
    FROM {{raw_union}} GROUP BY ALL
),
parsed AS (
    SELECT source_file, min(operational_view_date) AS min_valid_date,
           max(operational_view_date) AS max_valid_date
    FROM {{typed_orders}} GROUP BY ALL
)
FROM delivered JOIN parsed USING (source_file)
