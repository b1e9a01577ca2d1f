WITH names AS (
    SELECT unnest(['platform', 'last_status', 'customer_country', 'customer_city']) AS column_name
),
counts AS (
    SELECT column_name, category, count(*) FILTER (source_file = 'historical') AS older,
           count(*) FILTER (source_file = '2024_2025') AS newer
    FROM order_lines UNPIVOT INCLUDE NULLS (
        category FOR column_name IN (platform, last_status, customer_country, customer_city))
    GROUP BY ALL HAVING older + newer > 0
),
shares AS (
    SELECT *, (older + 0.5e0) / sum(older + 0.5e0) OVER (PARTITION BY column_name) AS p,
           (newer + 0.5e0) / sum(newer + 0.5e0) OVER (PARTITION BY column_name) AS q
    FROM counts
)
SELECT column_name, count(p) AS categories, count(*) FILTER (older = 0) AS new_categories,
       count(*) FILTER (newer = 0) AS lost_categories,
       coalesce(sum((q - p) * ln(q / p)), 0) AS stability_index
FROM names LEFT JOIN shares USING (column_name)
GROUP BY column_name
