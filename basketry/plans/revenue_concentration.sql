-- Share of the amount paid from the top 20% of buyers by spend and from the rest.
WITH kept AS (
  SELECT o.order_id, c.customer_unique_id
  FROM order_headers o JOIN order_customers c ON o.customer_id = c.customer_id
  WHERE o.order_id IN (SELECT order_id FROM order_items)
), spend AS (
  SELECT k.customer_unique_id, sum(CAST(round(p.payment_value * 100) AS BIGINT)) AS s
  FROM kept k JOIN order_payments p ON k.order_id = p.order_id
  WHERE k.customer_unique_id IS NOT NULL
  GROUP BY k.customer_unique_id HAVING sum(CAST(round(p.payment_value * 100) AS BIGINT)) IS NOT NULL
), t AS (SELECT quantile_cont(s, 0.8) AS thr, sum(s) AS total FROM spend),
g AS (
  SELECT coalesce(sum(s) FILTER (WHERE s >= thr), 0) AS top, coalesce(sum(s) FILTER (WHERE s < thr), 0) AS rest,
         any_value(total) AS total
  FROM spend, t
)
SELECT 'Top 20%' AS grupo, ((20000 * top + total) // (2 * total)) / 100.0 AS percentual_receita FROM g
UNION ALL
SELECT 'Demais 80%', ((20000 * rest + total) // (2 * total)) / 100.0 FROM g
