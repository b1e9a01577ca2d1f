-- Every export line with its unquoted fields and its kind.
WITH unframed AS (
    SELECT file_name, line_no, regexp_replace(line_text, '^\x{FEFF}|\r$', '', 'g') AS content
    FROM order_csv_lines
),
split AS (
    SELECT *, regexp_full_match(content || ',', '(("([^"]|"")*"|[^",]*),){15}') AS well_formed,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(content || ',', '("([^"]|"")*"|[^",]*),', 1)] AS fields
    FROM unframed
)
SELECT file_name, line_no, [nullif(field, '') FOR field IN fields] AS f,
       CASE WHEN coalesce(content, '') = '' THEN 'blank'
            WHEN NOT well_formed THEN 'rejected'
            WHEN fields = ['operational_view_date', 'user_uuid', 'customer_city',
                           'customer_country', 'order_uuid', 'parent_order_uuid', 'platform',
                           'fx_rate_loc_to_usd_fxn', 'list_price_operational',
                           'deal_discount_operational', 'gross_bookings_operational',
                           'margin_1_operational', 'vfm_operational', 'incentive_promo_code',
                           'last_status'] THEN 'header'
            ELSE 'accepted' END AS kind
FROM split
