-- Movements of persons between risk classes: everybody is scored again for every month, from all purchases up to its end.
WITH kept AS (
  SELECT c.customer_unique_id AS person, o.data_compra AS bought, strftime(o.data_compra, '%Y-%m') AS month,
         (SELECT sum(CAST(round(payment_value * 100) AS BIGINT)) FROM order_payments p WHERE p.order_id = o.order_id) AS cents
  FROM order_headers o JOIN order_customers c ON o.customer_id = c.customer_id
  WHERE o.order_id IN (SELECT order_id FROM order_items) AND o.order_id IN (SELECT order_id FROM order_payments)
    AND o.status_pedido = 'delivered' AND c.customer_unique_id IS NOT NULL AND o.data_compra IS NOT NULL
), months AS (
  SELECT month, max(bought) AS as_of, row_number() OVER (ORDER BY month) AS k FROM kept GROUP BY month
), known AS (
  SELECT k, m.month, person, date_sub('day', max(bought), any_value(as_of)) AS idle, sum(cents) AS spent
  FROM months m JOIN kept ON kept.month <= m.month GROUP BY k, m.month, person
), cuts AS (
  SELECT k, quantile_cont(idle, [0.2, 0.4, 0.6, 0.8]) AS r, quantile_cont(spent, [0.2, 0.4, 0.6, 0.8]) AS m FROM known GROUP BY k
), scored AS (
  SELECT k, month, person,
         5 - len([x FOR x IN r IF idle > x]) AS r_score, 1 + len([x FOR x IN m IF spent > x]) AS m_score
  FROM known JOIN cuts USING (k)
), classed AS (
  SELECT *, CASE WHEN m_score >= 4 AND r_score <= 2 THEN 'VIP em risco' WHEN m_score >= 4 THEN 'VIP' ELSE 'Demais' END AS class
  FROM scored
)
SELECT now.month AS mes, coalesce(before.class, 'Novo') AS classe_anterior, now.class AS classe_atual, count(*) AS clientes
FROM classed now LEFT JOIN classed before ON before.person = now.person AND before.k = now.k - 1
GROUP BY ALL
