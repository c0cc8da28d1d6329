-- Per order status: orders, late orders, known outcomes, late rate and freight relative to item value.
SELECT order_status,
       COUNT(*) AS orders,
       COUNT_IF(is_late) AS late_orders,
       COUNT(is_late) AS known_outcomes,
       TRY_DIVIDE(CAST(COUNT_IF(is_late) AS DOUBLE), CAST(COUNT(is_late) AS DOUBLE)) AS late_rate,
       TRY_DIVIDE(CAST(SUM(total_freight) AS DOUBLE), CAST(SUM(total_item_value) AS DOUBLE))
           AS freight_to_item_value
FROM {order_metrics}
GROUP BY order_status
