-- One row per calendar day between the earliest and latest of the five order dates.
WITH dates AS (
    SELECT CAST(CAST(order_purchase_timestamp AS TIMESTAMP) AS DATE) AS d FROM raw_orders
    UNION ALL SELECT CAST(CAST(order_approved_at AS TIMESTAMP) AS DATE) FROM raw_orders
    UNION ALL SELECT CAST(CAST(order_delivered_carrier_date AS TIMESTAMP) AS DATE) FROM raw_orders
    UNION ALL SELECT CAST(CAST(order_delivered_customer_date AS TIMESTAMP) AS DATE) FROM raw_orders
    UNION ALL SELECT CAST(CAST(order_estimated_delivery_date AS TIMESTAMP) AS DATE) FROM raw_orders
),
days AS (
    SELECT CAST(generate_series AS DATE) AS full_date
    FROM generate_series((SELECT min(d) FROM dates)::TIMESTAMP, (SELECT max(d) FROM dates)::TIMESTAMP,
                         INTERVAL 1 DAY)
)
SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key,
       full_date, CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month, CAST(day(full_date) AS INTEGER) AS day,
       CAST(weekofyear(full_date) AS INTEGER) AS iso_week, CAST(isodow(full_date) AS INTEGER) AS iso_weekday
FROM days
