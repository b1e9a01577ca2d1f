WITH days AS (SELECT DISTINCT user_uuid, day FROM {{customer_lines}}),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS report_date
    FROM days
)
SELECT report_date, count(DISTINCT user_uuid) FILTER (report_date = day) AS active_1d,
       count(DISTINCT user_uuid) FILTER (report_date - day < 30) AS active_30d,
       count(DISTINCT user_uuid) FILTER (report_date - day < 90) AS active_90d,
       count(DISTINCT user_uuid) AS active_365d
FROM calendar LEFT JOIN days ON day BETWEEN report_date - 364 AND report_date
GROUP BY report_date
