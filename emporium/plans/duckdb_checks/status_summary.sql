-- Per order status: orders, late orders, known outcomes, late rate and freight over item value.
WITH items AS (
    SELECT order_id, sum(CAST(price AS DECIMAL(18, 2))) AS item_value,
           sum(CAST(freight_value AS DECIMAL(18, 2))) AS freight
    FROM raw_order_items GROUP BY order_id
),
o AS (
    SELECT r.order_status,
           date_diff('day', CAST(CAST(r.order_estimated_delivery_date AS TIMESTAMP) AS DATE),
                     CAST(CAST(r.order_delivered_customer_date AS TIMESTAMP) AS DATE)) > 0 AS is_late,
           i.item_value, i.freight
    FROM raw_orders r JOIN raw_customers c USING (customer_id) LEFT JOIN items i USING (order_id)
)
SELECT order_status, count(*) AS orders, count(*) FILTER (WHERE is_late) AS late_orders,
       count(is_late) AS known_outcomes,
       CASE WHEN count(is_late) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE is_late))::DOUBLE / count(is_late) END AS late_rate,
       CASE WHEN sum(item_value) IS NULL OR sum(item_value) = 0 THEN NULL
            ELSE sum(freight)::DOUBLE / sum(item_value)::DOUBLE END AS freight_to_item_value
FROM o GROUP BY order_status
