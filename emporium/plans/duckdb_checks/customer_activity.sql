-- Per purchase month: active, new and returning persons.
WITH active AS (
    SELECT DISTINCT c.customer_unique_id,
           date_trunc('month', CAST(o.order_purchase_timestamp AS TIMESTAMP))::DATE AS month
    FROM raw_orders o JOIN raw_customers c USING (customer_id)
    WHERE c.customer_unique_id IS NOT NULL
),
firsts AS (
    SELECT customer_unique_id, min(month) AS first_month FROM active GROUP BY customer_unique_id
)
SELECT a.month, count(*) AS customers,
       count(*) FILTER (WHERE a.month = f.first_month) AS new_customers,
       count(*) - count(*) FILTER (WHERE a.month = f.first_month) AS returning_customers
FROM active a JOIN firsts f USING (customer_unique_id)
GROUP BY a.month
