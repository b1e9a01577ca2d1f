WITH days AS (
    SELECT user_uuid, day, order_month,
           day - lag(day) OVER (PARTITION BY user_uuid ORDER BY day) AS gap
    FROM (SELECT DISTINCT user_uuid, day, order_month FROM {{customer_lines}})
),
known AS (
    SELECT *, unnest(generate_series(order_month + INTERVAL 1 MONTH, TIMESTAMP '2025-03-01',
                                     INTERVAL 1 MONTH))::DATE AS snapshot_date
    FROM days
),
segments AS (
    SELECT user_uuid, snapshot_date,
           CASE WHEN snapshot_date - max(day) > 365 THEN 'churned'
                WHEN snapshot_date - min(day) <= 90 THEN 'new'
                WHEN max(gap) > 365 THEN 'reactivated' ELSE 'regular' END AS to_segment
    FROM known GROUP BY user_uuid, snapshot_date
),
moves AS (
    SELECT *, lag(to_segment, 1, 'none') OVER (PARTITION BY user_uuid ORDER BY snapshot_date)
                  AS from_segment
    FROM segments
)
SELECT snapshot_date, from_segment, to_segment, count(*) AS customers FROM moves GROUP BY ALL
