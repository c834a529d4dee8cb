-- Delivery performance per customer state over the sales fact.
WITH kept AS (
  SELECT c.customer_state AS uf_cliente,
         date_sub('day', o.data_compra, o.data_entrega_cliente) AS d,
         greatest(0, date_sub('day', o.prazo_estimado_entrega, o.data_entrega_cliente)) AS late
  FROM order_headers o JOIN order_customers c ON o.customer_id = c.customer_id
  WHERE o.order_id IN (SELECT order_id FROM order_items)
    AND o.order_id IN (SELECT order_id FROM order_payments)
)
SELECT uf_cliente, count(*) AS pedidos, count(d) AS entregues, avg(d) AS media_dias_entrega,
       count(*) FILTER (WHERE late > 0) AS atrasados,
       CASE WHEN count(d) > 0 THEN 100.0 * count(*) FILTER (WHERE late > 0) / count(d) END AS percentual_atraso,
       avg(late) FILTER (WHERE late > 0) AS media_dias_atraso
FROM kept GROUP BY uf_cliente
