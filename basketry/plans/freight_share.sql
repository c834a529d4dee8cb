-- Freight as a share of each order's total, over the items table alone.
WITH t AS (
  SELECT order_id, count(order_item_id) AS n,
         sum(CAST(round(price * 100) AS BIGINT)) AS pr, sum(CAST(round(freight_value * 100) AS BIGINT)) AS fr,
         sum(CAST(round(price * 100) AS BIGINT) + CAST(round(freight_value * 100) AS BIGINT)) AS tot
  FROM order_items GROUP BY order_id
)
SELECT order_id, n AS total_itens_pedido, pr / 100.0 AS total_produtos, fr / 100.0 AS total_frete,
       tot / 100.0 AS valor_total_pedido,
       CASE WHEN tot <> 0 AND fr IS NOT NULL THEN
         sign(fr * tot) * ((20000 * abs(fr) + abs(tot)) // (2 * abs(tot))) / 100.0 END AS percentual_frete_proporcional
FROM t ORDER BY percentual_frete_proporcional DESC NULLS FIRST
