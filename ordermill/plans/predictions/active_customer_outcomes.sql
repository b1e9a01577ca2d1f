-- What each customer with a line in the year before the cutoff did in the year after it.
SELECT user_uuid, NOT bool_or(ahead BETWEEN 0 AND 364) AS churned,
       round(coalesce(sum(margin) FILTER (ahead BETWEEN 0 AND 364), 0), 2)::DOUBLE
           AS actual_margin_usd
FROM (SELECT *, day - DATE '2024-03-01' AS ahead FROM {{customer_lines}})
GROUP BY user_uuid
HAVING bool_or(ahead BETWEEN -365 AND -1)
