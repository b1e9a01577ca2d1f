WITH raw_rows AS {{raw_union}}
FROM {{typed_rows}}
