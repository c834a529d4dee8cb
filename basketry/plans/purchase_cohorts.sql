-- Monthly first-purchase cohorts over the exact sales fact.
WITH kept AS (
  SELECT c.customer_unique_id AS person, o.data_compra
  FROM order_headers o JOIN order_customers c ON o.customer_id = c.customer_id
  WHERE o.order_id IN (SELECT order_id FROM order_items)
    AND o.order_id IN (SELECT order_id FROM order_payments)
    AND c.customer_unique_id IS NOT NULL AND o.data_compra IS NOT NULL
), m AS (
  SELECT DISTINCT person, year(data_compra) * 12 + month(data_compra) AS mi FROM kept
), f AS (SELECT person, min(mi) AS m0 FROM m GROUP BY person),
a AS (SELECT f.m0, m.mi - f.m0 AS k, count(*) AS active FROM m JOIN f USING (person) GROUP BY ALL),
s AS (SELECT m0, count(*) AS size FROM f GROUP BY m0)
SELECT printf('%04d-%02d', (a.m0 - 1) // 12, (a.m0 - 1) % 12 + 1) AS coorte, CAST(a.k AS INTEGER) AS meses_desde_primeira,
       a.active AS clientes_ativos, s.size AS clientes_coorte,
       ((20000 * a.active + s.size) // (2 * s.size)) / 100.0 AS percentual_retencao
FROM a JOIN s USING (m0)
