-- Histogram of item rows per order with each size's share of orders.
WITH s AS (SELECT order_id, count(*) AS size FROM order_items GROUP BY order_id),
h AS (SELECT size, count(*) AS n FROM s GROUP BY size)
SELECT CAST(size AS INTEGER) AS quantidade_itens, CAST(n AS INTEGER) AS quantidade_pedidos,
       ((20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 100.0 AS percentual
FROM h ORDER BY size
