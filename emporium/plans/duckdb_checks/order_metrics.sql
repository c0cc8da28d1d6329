-- Order grain joined to customers: known item, freight and payment totals, child counts,
-- the latest review's score and the delivery measures.
WITH reviews AS (
    SELECT order_id, CAST(review_score AS INTEGER) AS review_score
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY CAST(review_answer_timestamp AS TIMESTAMP) DESC NULLS FIRST, review_id DESC) AS rn
        FROM raw_order_reviews)
    WHERE rn = 1
),
items AS (
    SELECT order_id, sum(CAST(price AS DECIMAL(18, 2))) AS total_item_value,
           sum(CAST(freight_value AS DECIMAL(18, 2))) AS total_freight, count(*) AS item_count
    FROM raw_order_items GROUP BY order_id
),
payments AS (
    SELECT order_id, sum(CAST(payment_value AS DECIMAL(18, 2))) AS total_payment,
           count(*) AS payment_count
    FROM raw_order_payments GROUP BY order_id
),
orders AS (
    SELECT order_id, customer_id, order_status,
           CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_timestamp,
           CAST(order_delivered_customer_date AS TIMESTAMP) AS order_delivered_customer_date,
           CAST(order_estimated_delivery_date AS TIMESTAMP) AS order_estimated_delivery_date
    FROM raw_orders
)
SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_state, o.order_status,
       o.order_purchase_timestamp, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       i.total_item_value, i.total_freight, p.total_payment,
       coalesce(i.item_count, 0) AS item_count, coalesce(p.payment_count, 0) AS payment_count,
       r.review_score,
       (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp))
           / 86400000000.0 AS delivery_duration_days,
       date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                 CAST(o.order_delivered_customer_date AS DATE)) AS delivery_delay_days,
       date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                 CAST(o.order_delivered_customer_date AS DATE)) > 0 AS is_late
FROM orders o
JOIN raw_customers c USING (customer_id)
LEFT JOIN items i USING (order_id)
LEFT JOIN payments p USING (order_id)
LEFT JOIN reviews r USING (order_id)
