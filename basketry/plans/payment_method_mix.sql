-- Payment rows, orders and amounts per payment type.
SELECT payment_type, count(*) AS pagamentos, count(DISTINCT order_id) AS pedidos,
       sum(CAST(round(payment_value * 100) AS BIGINT)) / 100.0 AS valor_total,
       sum(CAST(round(payment_value * 100) AS BIGINT)) / (100.0 * count(payment_value)) AS valor_medio,
       avg(payment_installments) AS media_parcelas
FROM order_payments GROUP BY payment_type
