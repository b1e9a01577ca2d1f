WITH users AS (
    SELECT count(*) AS lines, min(day) AS first_day, round(sum(gross), 2)::DOUBLE AS bookings
    FROM {{usd_lines}} WHERE user_uuid IS NOT NULL GROUP BY user_uuid
)
SELECT count(*) AS total_customers, count(*) AS distinct_uuids,
       count(*) - count(bookings) AS null_bookings, count(*) - count(first_day) AS null_first_date,
       0::BIGINT AS null_segment, min(first_day) AS earliest_customer,
       max(first_day) AS latest_customer, min(lines) AS min_orders, max(lines) AS max_orders,
       round(avg(lines)::DECIMAL(38, 10), 2)::DOUBLE AS avg_orders,
       min(bookings) AS min_bookings_usd, max(bookings) AS max_bookings_usd
FROM users
