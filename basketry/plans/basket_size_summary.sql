-- One row of basket-size statistics.
WITH s AS (SELECT order_id, count(*) AS size FROM order_items GROUP BY order_id),
a AS (SELECT count(*) AS n, sum(size) AS items, min(size) AS lo, max(size) AS hi,
             count(*) FILTER (WHERE size > 1) AS multi FROM s)
SELECT CAST(n AS INTEGER) AS total_pedidos,
       CASE WHEN n > 0 THEN ((200 * items + n) // (2 * n)) / 100.0 END AS media_itens_por_pedido,
       CAST(lo AS INTEGER) AS menor_carrinho, CAST(hi AS INTEGER) AS maior_carrinho,
       CAST(multi AS INTEGER) AS pedidos_multiplos_itens,
       CASE WHEN n > 0 THEN ((20000 * multi + n) // (2 * n)) / 100.0 END AS percentual_multiplos_itens
FROM a
