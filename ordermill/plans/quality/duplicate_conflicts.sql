WITH copies AS (
    SELECT order_uuid, source_file,
           struct_pack(*COLUMNS(* EXCLUDE (source_file, platform_unknown, platform_raw))) AS line
    FROM {{standardised_orders}} WHERE order_uuid <> ''
),
varying AS (
    SELECT id, if(count(DISTINCT [COLUMNS(* EXCLUDE (id))]) > 1,
                  any_value(alias(COLUMNS(* EXCLUDE (id)))), NULL)
    FROM (SELECT order_uuid AS id, unnest(line) FROM copies) GROUP BY id
),
named AS (SELECT id, concat_ws(',', *COLUMNS(* EXCLUDE (id))) AS differing_columns FROM varying)
SELECT order_uuid, count(*) AS copies, count(DISTINCT source_file) = 2 AS in_both_feeds,
       count(DISTINCT line) AS versions, differing_columns
FROM copies JOIN named ON id = order_uuid
GROUP BY ALL
HAVING count(*) > 1
