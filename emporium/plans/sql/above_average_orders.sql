-- Top 100 orders by payment among those paying more than the mean known order payment.
SELECT order_id, total_payment
FROM {order_metrics}
WHERE total_payment > (SELECT AVG(total_payment) FROM {order_metrics})
ORDER BY total_payment DESC, order_id ASC
LIMIT 100
