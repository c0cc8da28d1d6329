-- Orders whose payment sequence is not exactly 1..n.
SELECT order_id,
       CAST(min(payment_sequential) AS BIGINT) AS min_sequence,
       CAST(max(payment_sequential) AS BIGINT) AS max_sequence,
       count(*) AS payment_rows,
       min(payment_sequential) > 1 AS flagged
FROM raw_order_payments
GROUP BY order_id
HAVING min(payment_sequential) <> 1 OR max(payment_sequential) <> count(*)
