WITH children AS (
    SELECT 'order_items.order_id->order_headers.order_id' AS relation, order_id AS k FROM order_items
    UNION ALL SELECT 'order_payments.order_id->order_headers.order_id', order_id FROM order_payments
    UNION ALL SELECT 'order_reviews.order_id->order_headers.order_id', order_id FROM order_reviews
    UNION ALL SELECT 'order_headers.customer_id->order_customers.customer_id', customer_id FROM order_headers
    UNION ALL SELECT 'order_items.product_id->product_catalog.product_id', product_id FROM order_items
), parents AS (
    SELECT 'order_headers' AS t, order_id AS p FROM order_headers
    UNION SELECT 'order_customers', customer_id FROM order_customers
    UNION SELECT 'product_catalog', product_id FROM product_catalog
), blanks AS (
    SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS b
), parent_forms AS (
    SELECT t, p, trim(p, b) AS w, lower(trim(p, b)) AS l FROM parents, blanks WHERE p IS NOT NULL
), lost AS (
    SELECT relation, split_part(split_part(relation, '->', 2), '.', 1) AS t, k, count(*) AS n_rows FROM children
    WHERE k IS NOT NULL GROUP BY ALL
), matched AS (
    SELECT relation, k, n_rows, p,
           CASE WHEN w = trim(k, b) THEN 1 WHEN l = lower(trim(k, b)) THEN 2 WHEN p IS NOT NULL THEN 3 ELSE 4 END AS rule
    FROM (SELECT * FROM lost ANTI JOIN parent_forms ON lost.t = parent_forms.t AND k = p) u CROSS JOIN blanks
    LEFT JOIN parent_forms f ON f.t = u.t AND (l = lower(trim(k, b))
        OR (length(trim(k, b)) >= 16 AND length(l) > length(trim(k, b)) AND starts_with(l, lower(trim(k, b)))))
)
SELECT relation, k AS child_key, CASE WHEN count(DISTINCT p) = 1 THEN min(p) END AS parent_key,
       ['whitespace', 'case', 'truncation', 'absent'][rule] AS cause, n_rows
FROM (SELECT * FROM matched QUALIFY rule = min(rule) OVER (PARTITION BY relation, k)) GROUP BY relation, k, n_rows, rule
