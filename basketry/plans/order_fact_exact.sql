-- Sales fact with true totals: items and payments are summed per order on their own.
WITH i AS (
  SELECT order_id, count(order_item_id) AS ids,
         sum(CAST(price AS DECIMAL(18, 2))) AS pr, sum(CAST(freight_value AS DECIMAL(18, 2))) AS fr
  FROM order_items GROUP BY order_id
), p AS (
  SELECT order_id, sum(CAST(payment_value AS DECIMAL(18, 2))) AS pv,
         string_agg(DISTINCT payment_type, ', ' ORDER BY payment_type) AS ft,
         max(payment_installments) AS mi
  FROM order_payments GROUP BY order_id
)
SELECT
  o.order_id AS id_pedido, o.customer_id AS id_cliente_pedido, c.customer_unique_id AS id_unico_cliente,
  c.customer_state AS uf_cliente, c.customer_city AS cidade_cliente, o.status_pedido,
  o.data_compra, o.data_aprovacao_pagamento, o.data_envio_transportadora,
  o.data_entrega_cliente, o.prazo_estimado_entrega,
  CAST(date_sub('day', o.data_compra, o.data_entrega_cliente) AS INTEGER) AS dias_entrega_real,
  greatest(0, CAST(date_sub('day', o.prazo_estimado_entrega, o.data_entrega_cliente) AS INTEGER)) AS dias_atraso,
  CAST(i.ids AS INTEGER) AS total_itens_comprados,
  CAST(i.pr AS DOUBLE) AS faturamento_produtos,
  CAST(i.fr AS DOUBLE) AS custo_frete,
  CAST(i.pr + i.fr AS DOUBLE) AS valor_total_pedido_calculado,
  CAST(p.pv AS DOUBLE) AS valor_efetivamente_pago,
  p.ft AS formas_pagamento,
  CAST(p.mi AS INTEGER) AS numero_max_parcelas
FROM order_headers o
JOIN order_customers c ON o.customer_id = c.customer_id
JOIN i ON o.order_id = i.order_id
JOIN p ON o.order_id = p.order_id
