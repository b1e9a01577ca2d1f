-- The lines that have a user and a date.
FROM {{usd_lines}}
WHERE user_uuid IS NOT NULL AND day IS NOT NULL
