SELECT file_name, line_no, f[1] AS operational_view_date, f[2] AS user_uuid, f[3] AS customer_city,
       f[4] AS customer_country, f[5] AS order_uuid, f[6] AS parent_order_uuid, f[7] AS platform,
       f[8] AS fx_rate_loc_to_usd_fxn, f[9] AS list_price_operational,
       f[10] AS deal_discount_operational, f[11] AS gross_bookings_operational,
       f[12] AS margin_1_operational, f[13] AS vfm_operational, f[14] AS incentive_promo_code,
       f[15] AS last_status
FROM {{classified_csv_lines}}
WHERE kind = 'accepted'
