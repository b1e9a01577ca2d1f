SELECT DISTINCT order_uuid, opening.changed_at AS opened_at, refund.changed_at AS refunded_at,
       (epoch_us(refunded_at) - epoch_us(opened_at)) / 3600e6 AS hours_to_refund
FROM order_updates opening JOIN order_updates refund USING (order_uuid)
WHERE opening.last_status = 'unredeemed' AND refund.last_status = 'refunded'
  AND hours_to_refund BETWEEN 0 AND 336
