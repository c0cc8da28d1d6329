-- Top 100 orders by payment among those paying more than the mean known order payment.
WITH payments AS (
    SELECT order_id, sum(CAST(payment_value AS DECIMAL(18, 2))) AS total_payment
    FROM raw_order_payments GROUP BY order_id
),
metrics AS (
    SELECT o.order_id, p.total_payment
    FROM raw_orders o JOIN raw_customers c USING (customer_id) LEFT JOIN payments p USING (order_id)
)
SELECT order_id, total_payment FROM metrics
WHERE total_payment > (SELECT avg(total_payment) FROM metrics)
ORDER BY total_payment DESC, order_id ASC
LIMIT 100
