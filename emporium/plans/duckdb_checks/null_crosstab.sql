-- Order status against missing approval, carrier and delivery dates, with margins.
WITH stacked AS (
    SELECT 'order_approved_at' AS date_column, order_status, order_approved_at IS NULL AS is_null FROM raw_orders
    UNION ALL
    SELECT 'order_delivered_carrier_date', order_status, order_delivered_carrier_date IS NULL FROM raw_orders
    UNION ALL
    SELECT 'order_delivered_customer_date', order_status, order_delivered_customer_date IS NULL FROM raw_orders
)
SELECT date_column, order_status, is_null, count(*) AS orders
FROM stacked
GROUP BY GROUPING SETS ((date_column, order_status, is_null), (date_column, order_status),
                        (date_column, is_null), (date_column))
