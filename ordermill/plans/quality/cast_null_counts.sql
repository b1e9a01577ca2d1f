FROM (SELECT count(*) - count(COLUMNS('operational|^fx_')), count(*) FROM {{typed_orders}})
    AS counts (null_date, null_fx_rate, null_list_price, null_deal_discount, null_gross_bookings,
               null_margin_1, null_vfm, total_rows)
