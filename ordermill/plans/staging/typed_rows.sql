-- The rows of "raw_rows" with a strictly parsed date and numbers.
WITH trimmed AS (
    SELECT COLUMNS(lambda c: NOT regexp_matches(c, 'operational|^fx_')),
           regexp_replace(COLUMNS('operational|^fx_'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM raw_rows
)
SELECT CASE WHEN regexp_full_match(operational_view_date, '\d{4}-\d\d?-\d\d?')
             AND operational_view_date NOT LIKE '0000%'
            THEN try_cast(operational_view_date AS DATE) END AS operational_view_date,
       user_uuid, customer_city, customer_country, order_uuid, parent_order_uuid, platform,
       CASE WHEN regexp_full_match(COLUMNS('^fx_|_operational$'),
                                   '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(COLUMNS('^fx_|_operational$') AS DOUBLE))
            THEN try_cast(COLUMNS('^fx_|_operational$') AS DOUBLE) END,
       incentive_promo_code, last_status, source_file
FROM trimmed
