-- The 100 most recently purchased delivered orders with payment and delivery outcome.
-- Unknown outcomes are kept; ties on purchase time are broken by order id.
SELECT order_id,
       order_purchase_timestamp,
       total_payment,
       CASE WHEN is_late THEN 'late' WHEN NOT is_late THEN 'on_time' ELSE 'unknown' END AS delivery_outcome
FROM {order_metrics}
WHERE order_status = 'delivered'
ORDER BY order_purchase_timestamp DESC, order_id ASC
LIMIT 100
