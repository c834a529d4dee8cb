-- Share of current reviews with a written message, and its mean trimmed length, per delivery outcome.
WITH cur AS (
  SELECT order_id, regexp_replace(review_comment_message, '^\s+|\s+$', '', 'g') AS txt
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
  SELECT cur.txt,
         CASE WHEN greatest(0, date_sub('day', k.prazo_estimado_entrega, k.data_entrega_cliente)) > 0 THEN 'Com Atraso'
              WHEN date_sub('day', k.data_compra, k.data_entrega_cliente) IS NOT NULL THEN 'No Prazo'
              ELSE 'Sem informação de entrega / Retido' END AS situacao_logistica
  FROM cur JOIN kept k ON cur.order_id = k.order_id
)
SELECT situacao_logistica, count(*) AS avaliacoes,
       count(*) FILTER (WHERE length(txt) > 0) AS com_mensagem,
       ((20000 * count(*) FILTER (WHERE length(txt) > 0) + count(*)) // (2 * count(*))) / 100.0 AS percentual_com_mensagem,
       CAST(sum(length(txt)) FILTER (WHERE length(txt) > 0) AS DOUBLE) / count(*) FILTER (WHERE length(txt) > 0)
         AS media_caracteres
FROM j GROUP BY situacao_logistica
