SELECT if(country_was_null, if(customer_country IS NULL, 'c · still null', 'b · backfilled'),
          'a · original value') AS country_resolution,
       count(*) AS row_count
FROM {{country_backfill}}
GROUP BY ALL
