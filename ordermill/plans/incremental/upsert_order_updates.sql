WITH incoming AS (
    SELECT u.* EXCLUDE (delivery_id, loaded_at, changed_at),
           coalesce(s.source_file, 'incremental') AS source_file
    FROM {{latest_updates}} u LEFT JOIN order_lines s USING (order_uuid)
),
both_states AS (FROM incoming UNION BY NAME FROM order_lines),
merged AS (FROM incoming UNION ALL BY NAME FROM order_lines ANTI JOIN incoming USING (order_uuid))
SELECT *, CASE WHEN order_uuid NOT IN (SELECT order_uuid FROM order_lines) THEN 'inserted'
               WHEN order_uuid IN (SELECT order_uuid FROM both_states GROUP BY ALL
                                   HAVING count(*) > 1) THEN 'updated'
               ELSE 'unchanged' END AS merge_action
FROM merged
