-- Persons with more than one order and their observed spend.
WITH payments AS (
    SELECT order_id, sum(CAST(payment_value AS DECIMAL(18, 2))) AS total_payment
    FROM raw_order_payments GROUP BY order_id
)
SELECT c.customer_unique_id, count(*) AS order_count, sum(p.total_payment) AS observed_spend
FROM raw_orders o JOIN raw_customers c USING (customer_id) LEFT JOIN payments p USING (order_id)
GROUP BY c.customer_unique_id HAVING count(*) > 1
