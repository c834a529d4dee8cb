-- Orders of the sales fact per status and delivery outcome.
WITH kept AS (
  SELECT o.*
  FROM order_headers o JOIN order_customers c ON o.customer_id = c.customer_id
  WHERE o.order_id IN (SELECT order_id FROM order_items)
    AND o.order_id IN (SELECT order_id FROM order_payments)
)
SELECT status_pedido,
       CASE WHEN greatest(0, date_sub('day', prazo_estimado_entrega, data_entrega_cliente)) > 0 THEN 'Com Atraso'
            WHEN date_sub('day', data_compra, data_entrega_cliente) IS NOT NULL THEN 'No Prazo'
            ELSE 'Sem informação de entrega / Retido' END AS situacao_logistica,
       CAST(count(*) AS INTEGER) AS total_pedidos
FROM kept GROUP BY ALL
