-- Per purchase month: orders, buyers, money, reviews, growth and running revenue (SQL twin).
WITH monthly AS (
    SELECT TRUNC(TO_DATE(order_purchase_timestamp), 'MM') AS month,
           COUNT(*) AS order_count,
           COUNT(DISTINCT customer_unique_id) AS customer_count,
           TRY_DIVIDE(CAST(SUM(total_payment) AS DOUBLE), CAST(COUNT(total_payment) AS DOUBLE)) AS average_order_value,
           COUNT(review_score) AS reviewed_orders,
           TRY_DIVIDE(CAST(SUM(review_score) AS DOUBLE), CAST(COUNT(review_score) AS DOUBLE)) AS average_review_score,
           CAST(SUM(total_item_value) AS DECIMAL(38, 2)) AS item_revenue,
           CAST(SUM(total_freight) AS DECIMAL(38, 2)) AS freight,
           CAST(SUM(total_payment) AS DECIMAL(38, 2)) AS payments
    FROM {orders}
    GROUP BY 1
)
SELECT month, order_count, customer_count, average_order_value, reviewed_orders, average_review_score,
       item_revenue, freight, payments,
       TRY_DIVIDE(CAST(order_count AS DOUBLE), CAST(LAG(order_count) OVER (ORDER BY month) AS DOUBLE)) - 1
           AS order_growth_rate,
       CAST(SUM(item_revenue) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38, 2)) AS running_item_revenue
FROM monthly
