-- Single-row overview of the selected orders (SQL twin of the DataFrame report).
WITH persons AS (
    SELECT customer_unique_id, COUNT(*) AS orders
    FROM {orders}
    WHERE customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
)
SELECT COUNT(*) AS order_count,
       COUNT(DISTINCT customer_unique_id) AS customer_count,
       CAST(SUM(total_item_value) AS DECIMAL(38, 2)) AS item_revenue,
       CAST(SUM(total_freight) AS DECIMAL(38, 2)) AS freight,
       CAST(SUM(total_payment) AS DECIMAL(38, 2)) AS payments,
       TRY_DIVIDE(CAST(SUM(total_payment) AS DOUBLE), CAST(COUNT(total_payment) AS DOUBLE)) AS average_order_value,
       COUNT(total_payment) AS known_payment_orders,
       TRY_DIVIDE(CAST(SUM(review_score) AS DOUBLE), CAST(COUNT(review_score) AS DOUBLE)) AS average_review_score,
       COUNT(review_score) AS reviewed_orders,
       TRY_DIVIDE(CAST(COUNT_IF(is_late) AS DOUBLE), CAST(COUNT(is_late) AS DOUBLE)) AS late_delivery_rate,
       COUNT(is_late) AS known_delivery_outcomes,
       (SELECT TRY_DIVIDE(CAST(COUNT_IF(orders > 1) AS DOUBLE), CAST(COUNT(*) AS DOUBLE)) FROM persons)
           AS repeat_customer_rate
FROM {orders}
