-- Both feeds as delivered, tagged with their origin.
SELECT *, 'historical' AS source_file FROM orders_historical
UNION ALL BY NAME
SELECT *, '2024_2025' AS source_file FROM orders_2024_2025
