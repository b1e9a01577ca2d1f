WITH profiles AS (
    UNPIVOT (SELECT {row_count: count(*), null_count: count(*) - count(COLUMNS(*)),
                     empty_count: count(nullif(COLUMNS(*)::VARCHAR = '', false)),
                     distinct_count: count(DISTINCT COLUMNS(*))} FROM order_lines)
    ON COLUMNS(*) INTO NAME column_name VALUE profile
)
SELECT column_name, replace(lower(column_type), 'varchar', 'string') AS data_type, description,
       unnest(profile)
FROM (DESCRIBE order_lines)
JOIN profiles USING (column_name)
LEFT JOIN (FROM {{current_notes}} WHERE table_name = 'orders') USING (column_name)
