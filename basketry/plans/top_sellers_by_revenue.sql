-- The ten sellers with the most product revenue over delivered orders.
WITH s AS (
  SELECT i.seller_id, coalesce(sum(CAST(round(i.price * 100) AS BIGINT)), 0) / 100.0 AS receita,
         count(*) AS itens, count(DISTINCT i.order_id) AS pedidos
  FROM order_items i JOIN order_headers o ON i.order_id = o.order_id
  WHERE o.status_pedido = 'delivered' AND i.seller_id IS NOT NULL
  GROUP BY i.seller_id
)
SELECT CAST(row_number() OVER (ORDER BY receita DESC, seller_id) AS INTEGER) AS posicao, seller_id, receita, itens, pedidos
FROM s ORDER BY posicao LIMIT 10
