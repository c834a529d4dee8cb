-- Review scores by delivery outcome over current reviews of the sales fact's orders.
WITH cur AS (
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp, created_at, updated_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY review_id, order_id
    ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST, review_score DESC NULLS LAST,
             review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST,
             review_creation_date DESC NULLS LAST, review_answer_timestamp DESC NULLS LAST) AS rn
  FROM order_reviews
) WHERE rn = 1
), kept AS (
  SELECT o.*
  FROM order_headers o JOIN order_customers c ON o.customer_id = c.customer_id
  WHERE o.order_id IN (SELECT order_id FROM order_items)
    AND o.order_id IN (SELECT order_id FROM order_payments)
), j AS (
  SELECT cur.review_score,
         CASE WHEN greatest(0, date_sub('day', k.prazo_estimado_entrega, k.data_entrega_cliente)) > 0 THEN 'Com Atraso'
              WHEN date_sub('day', k.data_compra, k.data_entrega_cliente) IS NOT NULL THEN 'No Prazo'
              ELSE 'Sem informação de entrega / Retido' END AS situacao_logistica
  FROM cur JOIN kept k ON cur.order_id = k.order_id
  WHERE cur.review_score IS NOT NULL
)
SELECT situacao_logistica, count(*) AS avaliacoes, avg(review_score) AS nota_media,
       ((20000 * count(*) FILTER (WHERE review_score <= 2) + count(*)) // (2 * count(*))) / 100.0 AS percentual_nota_baixa
FROM j GROUP BY situacao_logistica
