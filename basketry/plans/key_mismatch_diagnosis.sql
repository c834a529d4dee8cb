-- Child rows whose join key has no exact parent match, by first explaining cause.
WITH found AS (
SELECT 'order_items.order_id->order_headers.order_id' AS relation, cause, n FROM (
  SELECT u.n, CASE
    WHEN u.k IS NULL THEN 'null'
    WHEN EXISTS (SELECT 1 FROM (SELECT DISTINCT order_id AS k FROM order_headers) p WHERE regexp_replace(p.k, '^\s+|\s+$', '', 'g') = regexp_replace(u.k, '^\s+|\s+$', '', 'g')) THEN 'whitespace'
    WHEN EXISTS (SELECT 1 FROM (SELECT DISTINCT order_id AS k FROM order_headers) p WHERE lower(regexp_replace(p.k, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(u.k, '^\s+|\s+$', '', 'g'))) THEN 'case'
    WHEN EXISTS (SELECT 1 FROM (SELECT DISTINCT lower(regexp_replace(order_id, '^\s+|\s+$', '', 'g')) AS k FROM order_headers) p
                 WHERE starts_with(p.k, lower(regexp_replace(u.k, '^\s+|\s+$', '', 'g')))
                   AND length(p.k) > length(lower(regexp_replace(u.k, '^\s+|\s+$', '', 'g')))) THEN 'truncation'
    ELSE 'absent' END AS cause
  FROM (SELECT order_id AS k, count(*) AS n FROM order_items GROUP BY order_id) u
  WHERE u.k IS NULL OR u.k NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
)
UNION ALL
SELECT 'order_payments.order_id->order_headers.order_id' AS relation, cause, n FROM (
  SELECT u.n, CASE
    WHEN u.k IS NULL THEN 'null'
    WHEN EXISTS (SELECT 1 FROM (SELECT DISTINCT order_id AS k FROM order_headers) p WHERE regexp_replace(p.k, '^\s+|\s+$', '', 'g') = regexp_replace(u.k, '^\s+|\s+$', '', 'g')) THEN 'whitespace'
    WHEN EXISTS (SELECT 1 FROM (SELECT DISTINCT order_id AS k FROM order_headers) p WHERE lower(regexp_replace(p.k, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(u.k, '^\s+|\s+$', '', 'g'))) THEN 'case'
    WHEN EXISTS (SELECT 1 FROM (SELECT DISTINCT lower(regexp_replace(order_id, '^\s+|\s+$', '', 'g')) AS k FROM order_headers) p
                 WHERE starts_with(p.k, lower(regexp_replace(u.k, '^\s+|\s+$', '', 'g')))
                   AND length(p.k) > length(lower(regexp_replace(u.k, '^\s+|\s+$', '', 'g')))) THEN 'truncation'
    ELSE 'absent' END AS cause
  FROM (SELECT order_id AS k, count(*) AS n FROM order_payments GROUP BY order_id) u
  WHERE u.k IS NULL OR u.k NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
)
UNION ALL
SELECT 'order_reviews.order_id->order_headers.order_id' AS relation, cause, n FROM (
  SELECT u.n, CASE
    WHEN u.k IS NULL THEN 'null'
    WHEN EXISTS (SELECT 1 FROM (SELECT DISTINCT order_id AS k FROM order_headers) p WHERE regexp_replace(p.k, '^\s+|\s+$', '', 'g') = regexp_replace(u.k, '^\s+|\s+$', '', 'g')) THEN 'whitespace'
    WHEN EXISTS (SELECT 1 FROM (SELECT DISTINCT order_id AS k FROM order_headers) p WHERE lower(regexp_replace(p.k, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(u.k, '^\s+|\s+$', '', 'g'))) THEN 'case'
    WHEN EXISTS (SELECT 1 FROM (SELECT DISTINCT lower(regexp_replace(order_id, '^\s+|\s+$', '', 'g')) AS k FROM order_headers) p
                 WHERE starts_with(p.k, lower(regexp_replace(u.k, '^\s+|\s+$', '', 'g')))
                   AND length(p.k) > length(lower(regexp_replace(u.k, '^\s+|\s+$', '', 'g')))) THEN 'truncation'
    ELSE 'absent' END AS cause
  FROM (SELECT order_id AS k, count(*) AS n FROM order_reviews GROUP BY order_id) u
  WHERE u.k IS NULL OR u.k NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
)
UNION ALL
SELECT 'order_headers.customer_id->order_customers.customer_id' AS relation, cause, n FROM (
  SELECT u.n, CASE
    WHEN u.k IS NULL THEN 'null'
    WHEN EXISTS (SELECT 1 FROM (SELECT DISTINCT customer_id AS k FROM order_customers) p WHERE regexp_replace(p.k, '^\s+|\s+$', '', 'g') = regexp_replace(u.k, '^\s+|\s+$', '', 'g')) THEN 'whitespace'
    WHEN EXISTS (SELECT 1 FROM (SELECT DISTINCT customer_id AS k FROM order_customers) p WHERE lower(regexp_replace(p.k, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(u.k, '^\s+|\s+$', '', 'g'))) THEN 'case'
    WHEN EXISTS (SELECT 1 FROM (SELECT DISTINCT lower(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) AS k FROM order_customers) p
                 WHERE starts_with(p.k, lower(regexp_replace(u.k, '^\s+|\s+$', '', 'g')))
                   AND length(p.k) > length(lower(regexp_replace(u.k, '^\s+|\s+$', '', 'g')))) THEN 'truncation'
    ELSE 'absent' END AS cause
  FROM (SELECT customer_id AS k, count(*) AS n FROM order_headers GROUP BY customer_id) u
  WHERE u.k IS NULL OR u.k NOT IN (SELECT customer_id FROM order_customers WHERE customer_id IS NOT NULL)
)
UNION ALL
SELECT 'order_items.product_id->product_catalog.product_id' AS relation, cause, n FROM (
  SELECT u.n, CASE
    WHEN u.k IS NULL THEN 'null'
    WHEN EXISTS (SELECT 1 FROM (SELECT DISTINCT product_id AS k FROM product_catalog) p WHERE regexp_replace(p.k, '^\s+|\s+$', '', 'g') = regexp_replace(u.k, '^\s+|\s+$', '', 'g')) THEN 'whitespace'
    WHEN EXISTS (SELECT 1 FROM (SELECT DISTINCT product_id AS k FROM product_catalog) p WHERE lower(regexp_replace(p.k, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(u.k, '^\s+|\s+$', '', 'g'))) THEN 'case'
    WHEN EXISTS (SELECT 1 FROM (SELECT DISTINCT lower(regexp_replace(product_id, '^\s+|\s+$', '', 'g')) AS k FROM product_catalog) p
                 WHERE starts_with(p.k, lower(regexp_replace(u.k, '^\s+|\s+$', '', 'g')))
                   AND length(p.k) > length(lower(regexp_replace(u.k, '^\s+|\s+$', '', 'g')))) THEN 'truncation'
    ELSE 'absent' END AS cause
  FROM (SELECT product_id AS k, count(*) AS n FROM order_items GROUP BY product_id) u
  WHERE u.k IS NULL OR u.k NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL)
)
), rel AS (SELECT DISTINCT relation FROM (VALUES ('order_items.order_id->order_headers.order_id'), ('order_payments.order_id->order_headers.order_id'), ('order_reviews.order_id->order_headers.order_id'), ('order_headers.customer_id->order_customers.customer_id'), ('order_items.product_id->product_catalog.product_id')) t(relation)),
causes AS (SELECT cause FROM (VALUES ('null'), ('whitespace'), ('case'), ('truncation'), ('absent')) t(cause))
SELECT rel.relation, causes.cause, coalesce(sum(found.n), 0) AS n_rows, count(found.n) AS n_keys
FROM rel CROSS JOIN causes LEFT JOIN found ON found.relation = rel.relation AND found.cause = causes.cause
GROUP BY rel.relation, causes.cause
