SELECT user_uuid, count(DISTINCT day) - 1 AS repeat_days, max(day) - min(day) AS last_repeat_age,
       DATE '2025-03-01' - min(day) AS age_days
FROM {{customer_lines}}
WHERE day < '2025-03-01'
GROUP BY user_uuid
