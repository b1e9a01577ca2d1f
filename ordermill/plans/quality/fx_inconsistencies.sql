SELECT customer_country, operational_view_date, count(DISTINCT round(rate, 6)) AS distinct_rates,
       min(rate)::DOUBLE AS min_rate, max(rate)::DOUBLE AS max_rate
FROM {{usd_lines}}
WHERE customer_country IS NOT NULL
GROUP BY ALL
HAVING distinct_rates > 1
