-- Payments typed as cents with the zero-installment and missing-first-payment flags.
SELECT order_id,
       CAST(payment_sequential AS INTEGER) AS payment_sequential,
       payment_type,
       CAST(payment_installments AS INTEGER) AS payment_installments,
       CAST(payment_value AS DECIMAL(18, 2)) AS payment_value,
       coalesce(payment_installments < 1, false) AS flag_zero_installments,
       coalesce(min(payment_sequential) OVER (PARTITION BY order_id) > 1, false)
           AS flag_missing_first_payment
FROM raw_order_payments
