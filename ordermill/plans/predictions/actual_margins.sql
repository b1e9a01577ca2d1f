SELECT user_uuid, actual_margin_usd FROM {{active_customer_outcomes}}
