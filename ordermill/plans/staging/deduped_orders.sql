SELECT DISTINCT ON (order_uuid) *
FROM {{country_backfill}}
ORDER BY source_file <> 'historical', COLUMNS(*) NULLS FIRST
