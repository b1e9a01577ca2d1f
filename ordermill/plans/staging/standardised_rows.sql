-- The typed "raw_rows" with trimmed text, fixed case and mapped platforms.
WITH trimmed AS (
    SELECT COLUMNS('operational|^fx_|source_file'),
           regexp_replace(COLUMNS(lambda c: NOT regexp_matches(c, 'operational|^fx_|source_file')),
                          '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM {{typed_rows}}
),
mapped AS (
    SELECT *, CASE WHEN lower(platform) IN ('app', 'mobile', 'mobile app') THEN 'app'
                   WHEN lower(platform) IN ('web', 'desktop') THEN 'web'
                   WHEN lower(platform) = 'touch' THEN 'touch' END AS channel,
           regexp_extract_all(lower(customer_city), '[^ -]+|[ -]') AS words
    FROM trimmed
)
SELECT operational_view_date, user_uuid,
       CASE WHEN customer_city = '' THEN ''
            ELSE array_to_string([upper(word[1]) || word[2:] FOR word IN words], '')
       END AS customer_city,
       upper(customer_country) AS customer_country, order_uuid, parent_order_uuid,
       channel AS platform, COLUMNS('^fx_|_operational$'),
       nullif(incentive_promo_code, '') AS incentive_promo_code, lower(last_status) AS last_status,
       source_file, platform IS NOT NULL AND channel IS NULL AS platform_unknown,
       platform AS platform_raw
FROM mapped
