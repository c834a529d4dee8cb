-- Row counts of both sides and of the inner join of every join the marts use.
SELECT *, left_rows = right_rows AND right_rows = joined_rows AS all_equal FROM (
SELECT 'order_headers.customer_id=order_customers.customer_id' AS relation,
  (SELECT count(*) FROM order_headers) AS left_rows, (SELECT count(*) FROM order_customers) AS right_rows,
  (SELECT count(*) FROM order_headers l JOIN order_customers r ON l.customer_id = r.customer_id) AS joined_rows,
  (SELECT count(*) FROM order_headers l WHERE NOT EXISTS (SELECT 1 FROM order_customers r WHERE r.customer_id = l.customer_id)) AS left_unmatched,
  (SELECT count(*) FROM order_customers r WHERE NOT EXISTS (SELECT 1 FROM order_headers l WHERE l.customer_id = r.customer_id)) AS right_unmatched
UNION ALL
SELECT 'order_headers.order_id=order_items.order_id' AS relation,
  (SELECT count(*) FROM order_headers) AS left_rows, (SELECT count(*) FROM order_items) AS right_rows,
  (SELECT count(*) FROM order_headers l JOIN order_items r ON l.order_id = r.order_id) AS joined_rows,
  (SELECT count(*) FROM order_headers l WHERE NOT EXISTS (SELECT 1 FROM order_items r WHERE r.order_id = l.order_id)) AS left_unmatched,
  (SELECT count(*) FROM order_items r WHERE NOT EXISTS (SELECT 1 FROM order_headers l WHERE l.order_id = r.order_id)) AS right_unmatched
UNION ALL
SELECT 'order_headers.order_id=order_payments.order_id' AS relation,
  (SELECT count(*) FROM order_headers) AS left_rows, (SELECT count(*) FROM order_payments) AS right_rows,
  (SELECT count(*) FROM order_headers l JOIN order_payments r ON l.order_id = r.order_id) AS joined_rows,
  (SELECT count(*) FROM order_headers l WHERE NOT EXISTS (SELECT 1 FROM order_payments r WHERE r.order_id = l.order_id)) AS left_unmatched,
  (SELECT count(*) FROM order_payments r WHERE NOT EXISTS (SELECT 1 FROM order_headers l WHERE l.order_id = r.order_id)) AS right_unmatched
UNION ALL
SELECT 'order_items.product_id=product_catalog.product_id' AS relation,
  (SELECT count(*) FROM order_items) AS left_rows, (SELECT count(*) FROM product_catalog) AS right_rows,
  (SELECT count(*) FROM order_items l JOIN product_catalog r ON l.product_id = r.product_id) AS joined_rows,
  (SELECT count(*) FROM order_items l WHERE NOT EXISTS (SELECT 1 FROM product_catalog r WHERE r.product_id = l.product_id)) AS left_unmatched,
  (SELECT count(*) FROM product_catalog r WHERE NOT EXISTS (SELECT 1 FROM order_items l WHERE l.product_id = r.product_id)) AS right_unmatched
UNION ALL
SELECT 'order_headers.order_id=order_reviews.order_id' AS relation,
  (SELECT count(*) FROM order_headers) AS left_rows, (SELECT count(*) FROM order_reviews) AS right_rows,
  (SELECT count(*) FROM order_headers l JOIN order_reviews r ON l.order_id = r.order_id) AS joined_rows,
  (SELECT count(*) FROM order_headers l WHERE NOT EXISTS (SELECT 1 FROM order_reviews r WHERE r.order_id = l.order_id)) AS left_unmatched,
  (SELECT count(*) FROM order_reviews r WHERE NOT EXISTS (SELECT 1 FROM order_headers l WHERE l.order_id = r.order_id)) AS right_unmatched
)
