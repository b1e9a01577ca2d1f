-- Order lines with short names for the date and month, and exact decimal USD amounts.
-- DuckDB's 38 digits leave room for 4 decimals of an amount and 10 of a rate, which is all that the
-- sample tables have. Finer and larger values are tested against Python's decimals instead.
WITH rated AS (
    SELECT *, fx_rate_loc_to_usd_fxn::VARCHAR::DECIMAL(24, 10) AS rate FROM order_lines
)
SELECT *, operational_view_date AS day, date_trunc('month', day)::DATE AS order_month,
       deal_discount_operational::VARCHAR::DECIMAL(24, 4) * rate AS discount,
       gross_bookings_operational::VARCHAR::DECIMAL(24, 4) * rate AS gross,
       margin_1_operational::VARCHAR::DECIMAL(24, 4) * rate AS margin,
       vfm_operational::VARCHAR::DECIMAL(24, 4) * rate AS vfm
FROM rated
