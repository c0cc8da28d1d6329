-- Reviewed orders and mean score per delivery outcome.
SELECT CASE WHEN is_late THEN 'late' WHEN NOT is_late THEN 'on_time' ELSE 'unknown' END AS delivery_outcome,
       COUNT(review_score) AS reviewed_orders,
       AVG(review_score) AS average_score
FROM {order_metrics}
GROUP BY 1
