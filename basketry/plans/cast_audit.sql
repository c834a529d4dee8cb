-- Values that would fail or change under the planned type migration.
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, 'bigint' AS current_type, 'double' AS target_type,
  count(*) AS n_rows, count(*) FILTER (WHERE order_item_id IS NULL) AS n_null,
  count(*) FILTER (WHERE false) AS n_fail, count(*) FILTER (WHERE abs(order_item_id) > 9007199254740992 AND CAST(CAST(order_item_id AS DOUBLE) AS HUGEINT) <> order_item_id) AS n_lossy FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, 'bigint' AS current_type, 'int' AS target_type,
  count(*) AS n_rows, count(*) FILTER (WHERE payment_sequential IS NULL) AS n_null,
  count(*) FILTER (WHERE payment_sequential < -2147483648 OR payment_sequential > 2147483647) AS n_fail, count(*) FILTER (WHERE false) AS n_lossy FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, 'bigint' AS current_type, 'int' AS target_type,
  count(*) AS n_rows, count(*) FILTER (WHERE payment_installments IS NULL) AS n_null,
  count(*) FILTER (WHERE payment_installments < -2147483648 OR payment_installments > 2147483647) AS n_fail, count(*) FILTER (WHERE false) AS n_lossy FROM order_payments
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_name_length' AS column_name, 'bigint' AS current_type, 'int' AS target_type,
  count(*) AS n_rows, count(*) FILTER (WHERE product_name_length IS NULL) AS n_null,
  count(*) FILTER (WHERE product_name_length < -2147483648 OR product_name_length > 2147483647) AS n_fail, count(*) FILTER (WHERE false) AS n_lossy FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_description_length' AS column_name, 'bigint' AS current_type, 'int' AS target_type,
  count(*) AS n_rows, count(*) FILTER (WHERE product_description_length IS NULL) AS n_null,
  count(*) FILTER (WHERE product_description_length < -2147483648 OR product_description_length > 2147483647) AS n_fail, count(*) FILTER (WHERE false) AS n_lossy FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_weight_g' AS column_name, 'bigint' AS current_type, 'int' AS target_type,
  count(*) AS n_rows, count(*) FILTER (WHERE product_weight_g IS NULL) AS n_null,
  count(*) FILTER (WHERE product_weight_g < -2147483648 OR product_weight_g > 2147483647) AS n_fail, count(*) FILTER (WHERE false) AS n_lossy FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_length_cm' AS column_name, 'bigint' AS current_type, 'int' AS target_type,
  count(*) AS n_rows, count(*) FILTER (WHERE product_length_cm IS NULL) AS n_null,
  count(*) FILTER (WHERE product_length_cm < -2147483648 OR product_length_cm > 2147483647) AS n_fail, count(*) FILTER (WHERE false) AS n_lossy FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_height_cm' AS column_name, 'bigint' AS current_type, 'int' AS target_type,
  count(*) AS n_rows, count(*) FILTER (WHERE product_height_cm IS NULL) AS n_null,
  count(*) FILTER (WHERE product_height_cm < -2147483648 OR product_height_cm > 2147483647) AS n_fail, count(*) FILTER (WHERE false) AS n_lossy FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_width_cm' AS column_name, 'bigint' AS current_type, 'int' AS target_type,
  count(*) AS n_rows, count(*) FILTER (WHERE product_width_cm IS NULL) AS n_null,
  count(*) FILTER (WHERE product_width_cm < -2147483648 OR product_width_cm > 2147483647) AS n_fail, count(*) FILTER (WHERE false) AS n_lossy FROM product_catalog
