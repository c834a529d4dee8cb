-- Distribution of per-product mean item prices.
WITH m AS (
  SELECT product_id, sum(CAST(round(price * 100) AS BIGINT)) / (100.0 * count(price)) AS mp
  FROM order_items GROUP BY product_id HAVING count(price) > 0
)
SELECT avg(mp) AS media, quantile_cont(mp, 0.5) AS mediana, quantile_cont(mp, 0.25) AS q1,
       quantile_cont(mp, 0.75) AS q3, min(mp) AS minimo, max(mp) AS maximo
FROM m
