-- Delivered orders per purchase month with item revenue, payments and running revenue.
WITH reviews AS (
    SELECT order_id, review_score,
           review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL AS has_comment
    FROM (SELECT *, row_number() OVER (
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
    SELECT order_id, sum(CAST(payment_value AS DECIMAL(18, 2))) AS total_payment
    FROM raw_order_payments GROUP BY order_id
),
orders AS (
    SELECT o.order_id, o.order_status, c.customer_unique_id, c.customer_state,
           CAST(o.order_purchase_timestamp AS TIMESTAMP) AS purchased,
           (epoch_us(CAST(o.order_delivered_customer_date AS TIMESTAMP))
            - epoch_us(CAST(o.order_purchase_timestamp AS TIMESTAMP))) / 86400000000.0 AS duration,
           date_diff('day', CAST(CAST(o.order_estimated_delivery_date AS TIMESTAMP) AS DATE),
                     CAST(CAST(o.order_delivered_customer_date AS TIMESTAMP) AS DATE)) > 0 AS is_late,
           i.total_item_value, i.total_freight, coalesce(i.item_count, 0) AS item_count,
           p.total_payment, r.review_score, r.has_comment
    FROM raw_orders o
    LEFT JOIN raw_customers c USING (customer_id)
    LEFT JOIN items i USING (order_id)
    LEFT JOIN payments p USING (order_id)
    LEFT JOIN reviews r USING (order_id)
)
, monthly AS (
    SELECT date_trunc('month', purchased)::DATE AS month, count(*) AS order_count,
           sum(total_item_value) AS item_revenue, sum(total_payment) AS payments
    FROM orders WHERE order_status = 'delivered' GROUP BY 1
)
SELECT month, order_count, item_revenue, payments,
       sum(item_revenue) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS running_item_revenue
FROM monthly
