-- Stored values that are not in their standard spelling, with that spelling and how many rows hold them.
WITH stored AS (
  SELECT 'order_headers' AS table_name, 'status_pedido' AS column_name, status_pedido AS v FROM order_headers
  UNION ALL SELECT 'order_payments', 'payment_type', payment_type FROM order_payments
  UNION ALL SELECT 'product_catalog', 'product_category_name', product_category_name FROM product_catalog
  UNION ALL SELECT 'order_customers', 'customer_city', customer_city FROM order_customers
  UNION ALL SELECT 'order_customers', 'customer_state', customer_state FROM order_customers
  UNION ALL SELECT 'order_customers', 'customer_zip_code_prefix', customer_zip_code_prefix FROM order_customers
), spaced AS (
  SELECT table_name, column_name, v, count(*) AS n, trim(regexp_replace(v, '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS s
  FROM stored WHERE v IS NOT NULL GROUP BY ALL
), cased AS (
  SELECT *, CASE WHEN s = '' THEN NULL WHEN column_name = 'customer_state' THEN upper(s)
                 WHEN column_name = 'customer_zip_code_prefix' AND regexp_full_match(s, '[0-9]{4}') THEN '0' || s
                 ELSE lower(s) END AS c
  FROM spaced
), spellings AS (
  SELECT c, translate(c, 'áàâãéêíóôõúüç', 'aaaaeeiooouuc') AS plain, sum(n) AS n FROM cased
  WHERE column_name = 'customer_city' AND c IS NOT NULL GROUP BY c
), main AS (
  SELECT plain, c AS best FROM spellings QUALIFY row_number() OVER (PARTITION BY plain ORDER BY n DESC, c) = 1
), standard AS (
  SELECT table_name, column_name, v, n, CASE WHEN column_name = 'customer_city' THEN best ELSE c END AS standard
  FROM cased LEFT JOIN main ON plain = translate(c, 'áàâãéêíóôõúüç', 'aaaaeeiooouuc')
)
SELECT table_name, column_name, v AS valor_original, standard AS valor_padrao, n AS n_rows
FROM standard WHERE v IS DISTINCT FROM standard
