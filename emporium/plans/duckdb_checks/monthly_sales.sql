-- Per purchase month over all orders: orders, buyers, money, reviews, growth and running revenue.
WITH reviews AS (
    SELECT order_id, review_score
    FROM (SELECT *, row_number() OVER (
              PARTITION BY order_id
              ORDER BY CAST(review_answer_timestamp AS TIMESTAMP) DESC NULLS FIRST, review_id DESC) AS rn
          FROM raw_order_reviews)
    WHERE rn = 1
),
items AS (
    SELECT order_id, sum(CAST(price AS DECIMAL(18, 2))) AS total_item_value,
           sum(CAST(freight_value AS DECIMAL(18, 2))) AS total_freight
    FROM raw_order_items GROUP BY order_id
),
payments AS (
    SELECT order_id, sum(CAST(payment_value AS DECIMAL(18, 2))) AS total_payment
    FROM raw_order_payments GROUP BY order_id
),
orders AS (
    SELECT date_trunc('month', CAST(o.order_purchase_timestamp AS TIMESTAMP))::DATE AS month,
           c.customer_unique_id, i.total_item_value, i.total_freight, p.total_payment, r.review_score
    FROM raw_orders o
    LEFT JOIN raw_customers c USING (customer_id)
    LEFT JOIN items i USING (order_id)
    LEFT JOIN payments p USING (order_id)
    LEFT JOIN reviews r USING (order_id)
),
monthly AS (
    SELECT month, count(*) AS order_count, count(DISTINCT customer_unique_id) AS customer_count,
           avg(CAST(total_payment AS DOUBLE)) AS average_order_value,
           count(review_score) AS reviewed_orders, avg(review_score) AS average_review_score,
           sum(total_item_value) AS item_revenue, sum(total_freight) AS freight,
           sum(total_payment) AS payments
    FROM orders GROUP BY month
)
SELECT month, order_count, customer_count, average_order_value, reviewed_orders,
       average_review_score, item_revenue, freight, payments,
       order_count::DOUBLE / lag(order_count) OVER (ORDER BY month) - 1 AS order_growth_rate,
       sum(item_revenue) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS running_item_revenue
FROM monthly
