-- RFM features with 1-5 quintile scores over delivered orders of the exact sales fact.
WITH kept AS (
  SELECT o.order_id, o.data_compra, c.customer_unique_id
  FROM order_headers o JOIN order_customers c ON o.customer_id = c.customer_id
  WHERE o.status_pedido = 'delivered'
    AND o.order_id IN (SELECT order_id FROM order_items)
    AND o.order_id IN (SELECT order_id FROM order_payments)
), pay AS (
  SELECT order_id, sum(CAST(round(payment_value * 100) AS BIGINT)) AS s FROM order_payments GROUP BY order_id
), a AS (SELECT max(data_compra) AS as_of FROM kept),
p AS (
  SELECT customer_unique_id, max(data_compra) AS last_purchase,
         CAST(date_sub('day', max(data_compra), any_value(as_of)) AS INTEGER) AS recency_days,
         count(*) AS frequency, sum(pay.s) AS m
  FROM kept JOIN pay USING (order_id), a
  WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
), cuts AS (
  SELECT quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) AS r, quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8]) AS f,
         quantile_cont(m, [0.2, 0.4, 0.6, 0.8]) AS mm FROM p
), rfm AS (
  SELECT customer_unique_id, last_purchase, recency_days, frequency, m / 100.0 AS monetary,
         CAST(6 - (1 + CAST(recency_days > r[1] AS INT) + CAST(recency_days > r[2] AS INT)
                     + CAST(recency_days > r[3] AS INT) + CAST(recency_days > r[4] AS INT)) AS INTEGER) AS r_score,
         CAST(1 + CAST(frequency > f[1] AS INT) + CAST(frequency > f[2] AS INT)
                + CAST(frequency > f[3] AS INT) + CAST(frequency > f[4] AS INT) AS INTEGER) AS f_score,
         CAST(1 + CAST(m > mm[1] AS INT) + CAST(m > mm[2] AS INT)
                + CAST(m > mm[3] AS INT) + CAST(m > mm[4] AS INT) AS INTEGER) AS m_score
  FROM p, cuts
)
SELECT * FROM rfm
