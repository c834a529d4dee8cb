-- Orders of the exact sales fact whose payments differ from items plus freight.
WITH i AS (
  SELECT order_id, sum(CAST(price AS DECIMAL(18, 2))) + sum(CAST(freight_value AS DECIMAL(18, 2))) AS total
  FROM order_items GROUP BY order_id
), p AS (
  SELECT order_id, sum(CAST(payment_value AS DECIMAL(18, 2))) AS paid FROM order_payments GROUP BY order_id
), f AS (
  SELECT o.order_id, i.total, p.paid
  FROM order_headers o JOIN order_customers c ON o.customer_id = c.customer_id
  JOIN i ON o.order_id = i.order_id JOIN p ON o.order_id = p.order_id
)
SELECT order_id AS id_pedido, CAST(total AS DOUBLE) AS valor_total_pedido_calculado,
       CAST(paid AS DOUBLE) AS valor_efetivamente_pago, CAST(paid - total AS DOUBLE) AS diferenca,
       CASE WHEN paid - total IS NULL THEN 'sem valor' WHEN paid - total > 0 THEN 'pago a maior'
            ELSE 'pago a menor' END AS situacao
FROM f WHERE paid - total IS NULL OR paid - total <> 0
