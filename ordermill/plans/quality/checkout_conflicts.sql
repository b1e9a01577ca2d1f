SELECT parent_order_uuid, count(*) AS line_count,
       concat_ws(',',
                 if(count(DISTINCT [operational_view_date]) > 1, 'operational_view_date', NULL),
                 if(count(DISTINCT [user_uuid]) > 1, 'user_uuid', NULL),
                 if(count(DISTINCT [customer_country]) > 1, 'customer_country', NULL),
                 if(count(DISTINCT [platform]) > 1, 'platform', NULL),
                 if(count(DISTINCT [fx_rate_loc_to_usd_fxn]) > 1, 'fx_rate_loc_to_usd_fxn', NULL))
           AS differing_columns
FROM order_lines
WHERE parent_order_uuid <> ''
GROUP BY parent_order_uuid
HAVING differing_columns <> ''
