-- Orders with parsed times and three never-null anomaly flags.
SELECT order_id, customer_id, order_status,
       CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_timestamp,
       CAST(order_approved_at AS TIMESTAMP) AS order_approved_at,
       CAST(order_delivered_carrier_date AS TIMESTAMP) AS order_delivered_carrier_date,
       CAST(order_delivered_customer_date AS TIMESTAMP) AS order_delivered_customer_date,
       CAST(order_estimated_delivery_date AS TIMESTAMP) AS order_estimated_delivery_date,
       coalesce(CAST(order_delivered_carrier_date AS TIMESTAMP) < CAST(order_approved_at AS TIMESTAMP), false)
           AS flag_carrier_before_approval,
       coalesce(CAST(order_delivered_customer_date AS TIMESTAMP)
                < CAST(order_delivered_carrier_date AS TIMESTAMP), false) AS flag_delivery_before_carrier,
       coalesce(order_status = 'delivered' AND (order_approved_at IS NULL OR order_delivered_carrier_date IS NULL
                OR order_delivered_customer_date IS NULL), false) AS flag_delivered_missing_date
FROM raw_orders
