-- Per person with orders: frequency, last purchase, monetary value and recency as of the day after the last purchase.
WITH payments AS (
    SELECT order_id, sum(CAST(payment_value AS DECIMAL(18, 2))) AS total_payment
    FROM raw_order_payments GROUP BY order_id
),
orders AS (
    SELECT c.customer_unique_id, CAST(o.order_purchase_timestamp AS TIMESTAMP) AS purchased, p.total_payment
    FROM raw_orders o LEFT JOIN raw_customers c USING (customer_id) LEFT JOIN payments p USING (order_id)
),
reference AS (
    SELECT max(CAST(purchased AS DATE)) + INTERVAL 1 DAY AS as_of FROM orders
)
SELECT customer_unique_id, count(*) AS frequency, max(purchased) AS last_purchase,
       sum(total_payment) AS monetary,
       CAST(date_diff('day', CAST(max(purchased) AS DATE), CAST((SELECT as_of FROM reference) AS DATE)) AS INTEGER)
           AS recency_days
FROM orders WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
