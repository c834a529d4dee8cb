-- Orders and estimated product revenue per purchase month over the four-way join.
WITH fact AS (
  SELECT o.order_id, o.data_compra, sum(CAST(i.price AS DECIMAL(18, 2))) AS revenue
  FROM order_headers o
  JOIN order_customers c ON o.customer_id = c.customer_id
  JOIN order_items i ON o.order_id = i.order_id
  JOIN order_payments p ON o.order_id = p.order_id
  GROUP BY o.order_id, o.data_compra
)
SELECT strftime(data_compra, '%Y-%m') AS ano_mes,
       CAST(count(DISTINCT order_id) AS INTEGER) AS total_pedidos,
       CAST(sum(revenue) AS DOUBLE) AS faturamento_estimado
FROM fact
GROUP BY 1
ORDER BY 1 NULLS LAST
