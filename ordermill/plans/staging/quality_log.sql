SELECT order_uuid, source_file, country_was_null, platform_unknown, platform_raw
FROM {{deduped_orders}}
