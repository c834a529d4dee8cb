-- Last purchase per person and whole days from it to the latest purchase of the exact sales fact.
WITH kept AS (
  SELECT c.customer_unique_id, o.data_compra
  FROM order_headers o JOIN order_customers c ON o.customer_id = c.customer_id
  WHERE o.order_id IN (SELECT order_id FROM order_items)
    AND o.order_id IN (SELECT order_id FROM order_payments)
), a AS (SELECT max(data_compra) AS as_of FROM kept)
SELECT customer_unique_id AS id_unico_cliente, max(data_compra) AS data_ultima_compra,
       CAST(date_sub('day', max(data_compra), any_value(as_of)) AS INTEGER) AS dias_de_recencia
FROM kept, a WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
