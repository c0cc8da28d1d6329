-- One row over all orders: counts, money, review and late rates, and the repeat share.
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
    SELECT c.customer_unique_id, i.total_item_value, i.total_freight, p.total_payment, r.review_score,
           date_diff('day', CAST(CAST(o.order_estimated_delivery_date AS TIMESTAMP) AS DATE),
                     CAST(CAST(o.order_delivered_customer_date AS TIMESTAMP) AS DATE)) > 0 AS is_late
    FROM raw_orders o
    LEFT JOIN raw_customers c USING (customer_id)
    LEFT JOIN items i USING (order_id)
    LEFT JOIN payments p USING (order_id)
    LEFT JOIN reviews r USING (order_id)
),
persons AS (
    SELECT customer_unique_id, count(*) AS orders FROM orders
    WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
)
SELECT count(*) AS order_count,
       count(DISTINCT customer_unique_id) AS customer_count,
       sum(total_item_value) AS item_revenue,
       sum(total_freight) AS freight,
       sum(total_payment) AS payments,
       avg(CAST(total_payment AS DOUBLE)) AS average_order_value,
       count(total_payment) AS known_payment_orders,
       avg(review_score) AS average_review_score,
       count(review_score) AS reviewed_orders,
       (count(*) FILTER (WHERE is_late))::DOUBLE / nullif(count(is_late), 0) AS late_delivery_rate,
       count(is_late) AS known_delivery_outcomes,
       (SELECT (count(*) FILTER (WHERE orders > 1))::DOUBLE / nullif(count(*), 0) FROM persons)
           AS repeat_customer_rate
FROM orders
