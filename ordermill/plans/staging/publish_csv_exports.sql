WITH raw_rows AS (
    SELECT * EXCLUDE (file_name, line_no), file_name AS source_file FROM {{ingest_order_csv}}
),
winners AS (
    SELECT DISTINCT ON (order_uuid) * FROM {{filled_rows}}
    ORDER BY source_file, COLUMNS(*) NULLS FIRST
)
SELECT * EXCLUDE (country_was_null, platform_unknown, platform_raw) FROM winners
