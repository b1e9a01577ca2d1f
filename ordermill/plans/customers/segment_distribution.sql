SELECT customer_segment, count(*) AS customers,
       round((100 * customers / sum(customers) OVER ())::DECIMAL(38, 10), 2)::DOUBLE AS pct
FROM {{master_customer}}
GROUP BY customer_segment
