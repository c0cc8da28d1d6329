-- One row per person with keys 1..n in ascending person id order.
SELECT CAST(row_number() OVER (ORDER BY customer_unique_id) AS BIGINT) AS customer_key, customer_unique_id
FROM (SELECT DISTINCT customer_unique_id FROM raw_customers WHERE customer_unique_id IS NOT NULL)
