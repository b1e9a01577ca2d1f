SELECT * EXCLUDE (country_was_null, platform_unknown, platform_raw)
FROM {{deduped_orders}}
