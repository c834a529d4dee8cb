-- Orders of the sales fact (customer, item and payment present) per purchase hour and state.
WITH kept AS (
  SELECT o.order_id, o.data_compra, c.customer_state
  FROM order_headers o JOIN order_customers c ON o.customer_id = c.customer_id
  WHERE o.order_id IN (SELECT order_id FROM order_items)
    AND o.order_id IN (SELECT order_id FROM order_payments)
)
SELECT CAST(hour(data_compra) AS INTEGER) AS hora_do_dia, customer_state AS estado_cliente,
       CAST(count(*) AS INTEGER) AS quantidade_pedidos
FROM kept GROUP BY ALL ORDER BY quantidade_pedidos DESC
