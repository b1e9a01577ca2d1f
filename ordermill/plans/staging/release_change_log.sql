WITH earlier AS (
    WITH orders_2024_2025 AS (FROM orders_historical WHERE false)
    SELECT order_uuid, customer_country, to_json(line) AS fields FROM {{publish_orders}} line
),
later AS (SELECT *, to_json(line) AS fields FROM {{publish_orders}} line)
SELECT later.order_uuid, if(earlier.fields IS NULL, 'inserted', 'updated') AS change_type,
       if(earlier.fields IS NULL, NULL, array_to_string(
           [name FOR name IN json_keys(later.fields)
            IF (later.fields ->> name) IS DISTINCT FROM (earlier.fields ->> name)], ','))
           AS changed_columns,
       earlier.customer_country AS old_country, later.customer_country AS new_country,
       user_uuid, source_file
FROM later LEFT JOIN earlier ON later.order_uuid IS NOT DISTINCT FROM earlier.order_uuid
WHERE later.fields IS DISTINCT FROM earlier.fields
