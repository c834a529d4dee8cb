-- Headline figures over the exact-total sales fact.
WITH kept AS (
  SELECT o.*, c.customer_unique_id
  FROM order_headers o JOIN order_customers c ON o.customer_id = c.customer_id
  WHERE o.order_id IN (SELECT order_id FROM order_items)
    AND o.order_id IN (SELECT order_id FROM order_payments)
), revenue AS (
  SELECT sum(CAST(price AS DECIMAL(18, 2))) AS r FROM order_items WHERE order_id IN (SELECT order_id FROM kept)
), paid AS (
  SELECT sum(CAST(payment_value AS DECIMAL(18, 2))) AS p FROM order_payments WHERE order_id IN (SELECT order_id FROM kept)
), k AS (
  SELECT count(*) AS pedidos, count(DISTINCT customer_unique_id) AS clientes,
         count(date_sub('day', data_compra, data_entrega_cliente)) AS entregues,
         count(*) FILTER (WHERE date_sub('day', prazo_estimado_entrega, data_entrega_cliente) > 0) AS late
  FROM kept
)
SELECT pedidos, clientes, CAST(r AS DOUBLE) AS faturamento_produtos, CAST(p AS DOUBLE) AS valor_pago,
       CAST(round(p * 100) AS BIGINT) / (pedidos * 100.0) AS ticket_medio, entregues,
       CASE WHEN entregues > 0 THEN 100.0 * late / entregues END AS percentual_atraso
FROM k, revenue, paid
