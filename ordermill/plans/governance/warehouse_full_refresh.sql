WITH order_lines AS {{publish_orders}}
FROM {{master_customer}}
