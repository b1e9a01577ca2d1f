SELECT user_uuid, churned FROM {{active_customer_outcomes}}
