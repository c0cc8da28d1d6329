-- Persons with more than one order, with their order count and observed spend.
SELECT customer_unique_id,
       COUNT(*) AS order_count,
       CAST(SUM(total_payment) AS DECIMAL(38, 2)) AS observed_spend
FROM {order_metrics}
GROUP BY customer_unique_id
HAVING COUNT(*) > 1
