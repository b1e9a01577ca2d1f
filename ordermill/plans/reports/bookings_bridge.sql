WITH lines AS (
    SELECT *, year(day - INTERVAL 2 MONTH) AS period
    FROM {{customer_lines}}
    WHERE last_status <> 'refunded' AND day < '2025-03-01'
),
sales AS (SELECT user_uuid, period, coalesce(sum(gross), 0) AS gross FROM lines GROUP BY ALL),
covered AS (SELECT period AS own, count(DISTINCT order_month)::INT AS n FROM lines GROUP BY ALL),
year_before AS (SELECT user_uuid, period + 1 AS period, gross FROM sales WHERE period < 2024),
paired AS (
    SELECT period, now.gross AS current_gross, earlier.gross AS prior_gross,
           period = min(period) OVER (PARTITION BY user_uuid) AS is_first
    FROM sales now FULL JOIN year_before earlier USING (user_uuid, period)
)
SELECT make_date(period, 3, 1) AS period_start,
       CASE WHEN current_gross IS NULL THEN 'lost' WHEN is_first THEN 'new'
            WHEN prior_gross IS NULL THEN 'returned' WHEN current_gross > prior_gross THEN 'grew'
            WHEN current_gross < prior_gross THEN 'shrank' ELSE 'level' END AS movement,
       count(*) AS customers,
       round(sum(coalesce(prior_gross, 0)), 2)::DOUBLE AS prior_gross_usd,
       round(sum(coalesce(current_gross, 0)), 2)::DOUBLE AS gross_usd,
       round(sum(coalesce(current_gross, 0) - coalesce(prior_gross, 0)), 2)::DOUBLE AS change_usd,
       coalesce(now.n, 0) AS months_covered, coalesce(earlier.n, 0) AS prior_months_covered,
       coalesce(now.n + earlier.n = 24, false) AS is_comparable
FROM paired
LEFT JOIN covered now ON now.own = period
LEFT JOIN covered earlier ON earlier.own = period - 1
GROUP BY ALL
