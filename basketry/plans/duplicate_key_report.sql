-- Repeated rows and natural keys per table.
SELECT 'order_headers' AS table_name, 'order_id' AS key_columns,
  (SELECT count(*) FROM order_headers) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) AS distinct_rows,
  (SELECT count(*) FROM order_headers WHERE order_id IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT DISTINCT order_id FROM order_headers WHERE NOT (order_id IS NULL))) AS distinct_keys,
  (SELECT count(*) FROM (SELECT order_id FROM order_headers WHERE NOT (order_id IS NULL) GROUP BY order_id HAVING count(*) >= 2)) AS repeated_keys,
  (SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM order_headers) WHERE NOT (order_id IS NULL) GROUP BY order_id HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'order_customers' AS table_name, 'customer_id' AS key_columns,
  (SELECT count(*) FROM order_customers) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM order_customers)) AS distinct_rows,
  (SELECT count(*) FROM order_customers WHERE customer_id IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM order_customers WHERE NOT (customer_id IS NULL))) AS distinct_keys,
  (SELECT count(*) FROM (SELECT customer_id FROM order_customers WHERE NOT (customer_id IS NULL) GROUP BY customer_id HAVING count(*) >= 2)) AS repeated_keys,
  (SELECT count(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM order_customers) WHERE NOT (customer_id IS NULL) GROUP BY customer_id HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'order_items' AS table_name, 'order_id,order_item_id' AS key_columns,
  (SELECT count(*) FROM order_items) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS distinct_rows,
  (SELECT count(*) FROM order_items WHERE order_id IS NULL OR order_item_id IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items WHERE NOT (order_id IS NULL OR order_item_id IS NULL))) AS distinct_keys,
  (SELECT count(*) FROM (SELECT order_id, order_item_id FROM order_items WHERE NOT (order_id IS NULL OR order_item_id IS NULL) GROUP BY order_id, order_item_id HAVING count(*) >= 2)) AS repeated_keys,
  (SELECT count(*) FROM (SELECT order_id, order_item_id FROM (SELECT DISTINCT * FROM order_items) WHERE NOT (order_id IS NULL OR order_item_id IS NULL) GROUP BY order_id, order_item_id HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id,payment_sequential' AS key_columns,
  (SELECT count(*) FROM order_payments) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS distinct_rows,
  (SELECT count(*) FROM order_payments WHERE order_id IS NULL OR payment_sequential IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM order_payments WHERE NOT (order_id IS NULL OR payment_sequential IS NULL))) AS distinct_keys,
  (SELECT count(*) FROM (SELECT order_id, payment_sequential FROM order_payments WHERE NOT (order_id IS NULL OR payment_sequential IS NULL) GROUP BY order_id, payment_sequential HAVING count(*) >= 2)) AS repeated_keys,
  (SELECT count(*) FROM (SELECT order_id, payment_sequential FROM (SELECT DISTINCT * FROM order_payments) WHERE NOT (order_id IS NULL OR payment_sequential IS NULL) GROUP BY order_id, payment_sequential HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_id' AS key_columns,
  (SELECT count(*) FROM product_catalog) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM product_catalog)) AS distinct_rows,
  (SELECT count(*) FROM product_catalog WHERE product_id IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT DISTINCT product_id FROM product_catalog WHERE NOT (product_id IS NULL))) AS distinct_keys,
  (SELECT count(*) FROM (SELECT product_id FROM product_catalog WHERE NOT (product_id IS NULL) GROUP BY product_id HAVING count(*) >= 2)) AS repeated_keys,
  (SELECT count(*) FROM (SELECT product_id FROM (SELECT DISTINCT * FROM product_catalog) WHERE NOT (product_id IS NULL) GROUP BY product_id HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id,order_id' AS key_columns,
  (SELECT count(*) FROM order_reviews) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS distinct_rows,
  (SELECT count(*) FROM order_reviews WHERE review_id IS NULL OR order_id IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT DISTINCT review_id, order_id FROM order_reviews WHERE NOT (review_id IS NULL OR order_id IS NULL))) AS distinct_keys,
  (SELECT count(*) FROM (SELECT review_id, order_id FROM order_reviews WHERE NOT (review_id IS NULL OR order_id IS NULL) GROUP BY review_id, order_id HAVING count(*) >= 2)) AS repeated_keys,
  (SELECT count(*) FROM (SELECT review_id, order_id FROM (SELECT DISTINCT * FROM order_reviews) WHERE NOT (review_id IS NULL OR order_id IS NULL) GROUP BY review_id, order_id HAVING count(*) >= 2)) AS conflicting_keys
