WITH held AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
sold AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id)
SELECT a.product_id AS produto_a, b.product_id AS produto_b, count(*) AS pedidos_juntos,
       any_value(sa.n) AS pedidos_a, any_value(sb.n) AS pedidos_b,
       (count(*) * (SELECT count(DISTINCT order_id) FROM held))::DOUBLE / (any_value(sa.n) * any_value(sb.n))::DOUBLE AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN sold sa ON sa.product_id = a.product_id JOIN sold sb ON sb.product_id = b.product_id
GROUP BY a.product_id, b.product_id
