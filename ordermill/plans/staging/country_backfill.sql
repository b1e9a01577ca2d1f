WITH raw_rows AS {{raw_union}}
FROM {{filled_rows}}
