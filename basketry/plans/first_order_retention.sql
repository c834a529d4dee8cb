-- Share of persons who buy again within 180 days, by delivery outcome and lowest review score of their first order.
WITH kept AS (
  SELECT c.customer_unique_id AS person, o.order_id, o.data_compra AS bought,
         CASE WHEN greatest(0, date_sub('day', prazo_estimado_entrega, data_entrega_cliente)) > 0 THEN 'Com Atraso'
              WHEN date_sub('day', data_compra, data_entrega_cliente) IS NOT NULL THEN 'No Prazo'
              ELSE 'Sem informação de entrega / Retido' END AS outcome
  FROM order_headers o JOIN order_customers c ON o.customer_id = c.customer_id
  WHERE o.order_id IN (SELECT order_id FROM order_items) AND o.order_id IN (SELECT order_id FROM order_payments)
    AND c.customer_unique_id IS NOT NULL AND o.data_compra IS NOT NULL
), numbered AS (
  SELECT *, row_number() OVER w AS n, lead(bought) OVER w AS next FROM kept WINDOW w AS (PARTITION BY person ORDER BY bought, order_id)
), scores AS (
  SELECT order_id, min(review_score) AS score
  FROM (SELECT *, rank() OVER (PARTITION BY review_id, order_id ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST) AS r
        FROM order_reviews) WHERE r = 1 GROUP BY order_id
)
SELECT outcome AS situacao_logistica, score AS nota, count(*) AS clientes,
       count(*) FILTER (WHERE next <= bought + INTERVAL 180 DAY) AS retornaram,
       ((20000 * count(*) FILTER (WHERE next <= bought + INTERVAL 180 DAY) + count(*)) // (2 * count(*))) / 100.0 AS percentual_retorno
FROM numbered LEFT JOIN scores USING (order_id)
WHERE n = 1 AND bought + INTERVAL 180 DAY <= (SELECT max(bought) FROM kept)
GROUP BY outcome, score
