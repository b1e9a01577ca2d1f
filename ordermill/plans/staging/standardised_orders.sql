WITH raw_rows AS {{raw_union}}
FROM {{standardised_rows}}
