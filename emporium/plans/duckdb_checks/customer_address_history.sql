-- Periods as gaps and islands: the two row numbers of an order keep their distance while the ZIP stays.
WITH sent AS (
    SELECT c.customer_unique_id, lpad(CAST(c.customer_zip_code_prefix AS VARCHAR), 5, '0') AS zip,
           c.customer_city, c.customer_state, o.order_id, CAST(o.order_purchase_timestamp AS TIMESTAMP) AS bought
    FROM raw_orders o JOIN raw_customers c USING (customer_id)
    WHERE c.customer_zip_code_prefix IS NOT NULL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY bought, order_id)
            - row_number() OVER (PARTITION BY customer_unique_id, zip ORDER BY bought, order_id) AS island
    FROM sent
), periods AS (
    SELECT customer_unique_id, zip AS customer_zip_code_prefix, min(bought) AS valid_from, min((bought, order_id)) AS opened,
           arg_max({'city': customer_city, 'state': customer_state}, (bought, order_id)) AS place, count(*) AS order_count
    FROM islands GROUP BY customer_unique_id, zip, island
)
SELECT customer_unique_id, row_number() OVER person AS version, customer_zip_code_prefix,
       place.city AS customer_city, place.state AS customer_state, valid_from, lead(valid_from) OVER person AS valid_to, lead(valid_from) OVER person IS NULL AS is_current, order_count
FROM periods WINDOW person AS (PARTITION BY customer_unique_id ORDER BY opened)
