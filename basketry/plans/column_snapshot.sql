-- Row count, sum, mean and NULL count of every numeric column.
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, count(*) AS row_count,
  CAST(sum(order_item_id) AS DOUBLE) AS sum_value, CAST(sum(order_item_id) AS DOUBLE) / count(order_item_id) AS mean_value,
  count(*) FILTER (WHERE order_item_id IS NULL) AS null_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, count(*) AS row_count,
  CAST(sum(price) AS DOUBLE) AS sum_value, CAST(sum(price) AS DOUBLE) / count(price) AS mean_value,
  count(*) FILTER (WHERE price IS NULL) AS null_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, count(*) AS row_count,
  CAST(sum(freight_value) AS DOUBLE) AS sum_value, CAST(sum(freight_value) AS DOUBLE) / count(freight_value) AS mean_value,
  count(*) FILTER (WHERE freight_value IS NULL) AS null_count FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, count(*) AS row_count,
  CAST(sum(payment_sequential) AS DOUBLE) AS sum_value, CAST(sum(payment_sequential) AS DOUBLE) / count(payment_sequential) AS mean_value,
  count(*) FILTER (WHERE payment_sequential IS NULL) AS null_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, count(*) AS row_count,
  CAST(sum(payment_installments) AS DOUBLE) AS sum_value, CAST(sum(payment_installments) AS DOUBLE) / count(payment_installments) AS mean_value,
  count(*) FILTER (WHERE payment_installments IS NULL) AS null_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, count(*) AS row_count,
  CAST(sum(payment_value) AS DOUBLE) AS sum_value, CAST(sum(payment_value) AS DOUBLE) / count(payment_value) AS mean_value,
  count(*) FILTER (WHERE payment_value IS NULL) AS null_count FROM order_payments
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_name_length' AS column_name, count(*) AS row_count,
  CAST(sum(product_name_length) AS DOUBLE) AS sum_value, CAST(sum(product_name_length) AS DOUBLE) / count(product_name_length) AS mean_value,
  count(*) FILTER (WHERE product_name_length IS NULL) AS null_count FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_description_length' AS column_name, count(*) AS row_count,
  CAST(sum(product_description_length) AS DOUBLE) AS sum_value, CAST(sum(product_description_length) AS DOUBLE) / count(product_description_length) AS mean_value,
  count(*) FILTER (WHERE product_description_length IS NULL) AS null_count FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_weight_g' AS column_name, count(*) AS row_count,
  CAST(sum(product_weight_g) AS DOUBLE) AS sum_value, CAST(sum(product_weight_g) AS DOUBLE) / count(product_weight_g) AS mean_value,
  count(*) FILTER (WHERE product_weight_g IS NULL) AS null_count FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_length_cm' AS column_name, count(*) AS row_count,
  CAST(sum(product_length_cm) AS DOUBLE) AS sum_value, CAST(sum(product_length_cm) AS DOUBLE) / count(product_length_cm) AS mean_value,
  count(*) FILTER (WHERE product_length_cm IS NULL) AS null_count FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_height_cm' AS column_name, count(*) AS row_count,
  CAST(sum(product_height_cm) AS DOUBLE) AS sum_value, CAST(sum(product_height_cm) AS DOUBLE) / count(product_height_cm) AS mean_value,
  count(*) FILTER (WHERE product_height_cm IS NULL) AS null_count FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_width_cm' AS column_name, count(*) AS row_count,
  CAST(sum(product_width_cm) AS DOUBLE) AS sum_value, CAST(sum(product_width_cm) AS DOUBLE) / count(product_width_cm) AS mean_value,
  count(*) FILTER (WHERE product_width_cm IS NULL) AS null_count FROM product_catalog
