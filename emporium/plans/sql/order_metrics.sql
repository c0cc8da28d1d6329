-- Slim order grain from the cleaned tables: children aggregated per order before joining,
-- customers joined with an inner join, durations in fractional days.
WITH items AS (
    SELECT order_id, SUM(price) AS total_item_value, SUM(freight_value) AS total_freight,
           COUNT(*) AS item_count
    FROM {order_items}
    GROUP BY order_id
),
payments AS (
    SELECT order_id, SUM(payment_value) AS total_payment, COUNT(*) AS payment_count
    FROM {order_payments}
    GROUP BY order_id
),
timed AS (
    SELECT o.*,
           DATEDIFF(TO_DATE(o.order_delivered_customer_date), TO_DATE(o.order_estimated_delivery_date))
               AS delivery_delay_days
    FROM {orders} o
)
SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_state, o.order_status,
       o.order_purchase_timestamp, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       i.total_item_value, i.total_freight, p.total_payment,
       COALESCE(i.item_count, 0) AS item_count,
       COALESCE(p.payment_count, 0) AS payment_count,
       r.review_score,
       TIMESTAMPDIFF(MICROSECOND, o.order_purchase_timestamp, o.order_delivered_customer_date)
           / 86400000000D AS delivery_duration_days,
       o.delivery_delay_days,
       o.delivery_delay_days > 0 AS is_late
FROM timed o
JOIN {customers} c ON c.customer_id = o.customer_id
LEFT JOIN items i ON i.order_id = o.order_id
LEFT JOIN payments p ON p.order_id = o.order_id
LEFT JOIN {order_reviews} r ON r.order_id = o.order_id
