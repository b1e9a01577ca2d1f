WITH cells AS (
    SELECT source_file, column_name,
           regexp_replace(delivered, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS text
    FROM (UNPIVOT {{raw_union}} ON COLUMNS('operational|^fx_')
          INTO NAME column_name VALUE delivered)
),
judged AS (
    SELECT *, CASE WHEN column_name = 'operational_view_date'
                   THEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?') AND text NOT LIKE '0000%'
                        AND try_cast(text AS DATE) IS NOT NULL
                   ELSE regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                        AND isfinite(try_cast(text AS DOUBLE)) END AS is_sound
    FROM cells
)
SELECT source_file, column_name,
       regexp_replace(regexp_replace(text, '\d+', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS pattern,
       count(*) AS row_count, min(text) AS example
FROM judged
WHERE is_sound IS NOT TRUE
GROUP BY ALL
