WITH lines AS (
    SELECT order_uuid, last_status = 'refunded' AS refund, fx_rate_loc_to_usd_fxn AS rate,
           list_price_operational AS price, deal_discount_operational AS discount,
           gross_bookings_operational AS gross, margin_1_operational AS margin,
           vfm_operational AS vfm, [rate, price, discount, gross, margin, vfm] AS numbers
    FROM order_lines
),
-- For each rule in turn, the position among the numbers of the one to blame.
blames AS (
    SELECT order_uuid, numbers, unnest(range(1, 12)) AS rule_no, unnest([
        if(rate <= 0 OR rate > 10000, 1, NULL),
        list_position([number IS NULL FOR number IN numbers], true),
        if(price < 0, 2, NULL),
        if(discount < 0, 3, NULL),
        if(NOT refund AND discount > price + 0.01, 3, NULL),
        if(NOT refund AND abs(gross - (price - discount)) > greatest(0.1, 0.01 * abs(price)),
           4, NULL),
        if(refund AND gross >= 0, 4, NULL),
        if(NOT refund AND gross < 0, 4, NULL),
        if(refund, list_position([margin > 0, vfm > 0], true) + 4, NULL),
        if(NOT refund AND margin > gross + 0.01, 5, NULL),
        if(NOT refund AND vfm > margin + 0.01, 6, NULL)]) AS blamed
    FROM lines
)
SELECT order_uuid, printf('F%02d', rule_no) AS rule_id,
       ['fx_rate_loc_to_usd_fxn', 'list_price_operational', 'deal_discount_operational',
        'gross_bookings_operational', 'margin_1_operational', 'vfm_operational'][blamed]
           AS failing_column,
       numbers[blamed] AS failing_value
FROM blames
WHERE blamed IS NOT NULL
