-- Customers with ZIP prefixes as text, padded to five characters and never cut.
SELECT customer_id,
       customer_unique_id,
       CASE WHEN length(CAST(customer_zip_code_prefix AS VARCHAR)) < 5
            THEN lpad(CAST(customer_zip_code_prefix AS VARCHAR), 5, '0')
            ELSE CAST(customer_zip_code_prefix AS VARCHAR) END AS customer_zip_code_prefix,
       customer_city,
       customer_state
FROM raw_customers
