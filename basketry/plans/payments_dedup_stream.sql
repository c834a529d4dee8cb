-- Each distinct payment row exactly once.
SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM order_payments
