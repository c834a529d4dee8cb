WITH placed AS (
    SELECT c.customer_unique_id, o.data_compra, o.order_id,
           translate(trim(regexp_replace(lower(c.customer_city), '\s+', ' ', 'g')), 'áàâãéêíóôõúüç', 'aaaaeeiooouuc') AS cidade,
           upper(trim(c.customer_state, E' \t\n\r')) AS uf
    FROM order_headers o JOIN order_customers c USING (customer_id)
    WHERE c.customer_unique_id IS NOT NULL AND o.data_compra IS NOT NULL
      AND c.customer_city IS NOT NULL AND c.customer_state IS NOT NULL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY data_compra, order_id)
            - row_number() OVER (PARTITION BY customer_unique_id, cidade, uf ORDER BY data_compra, order_id) AS island
    FROM placed),
stays AS (
    SELECT customer_unique_id, cidade, uf, min((data_compra, order_id)) AS first, min(data_compra) AS desde, count(*) AS pedidos
    FROM numbered GROUP BY customer_unique_id, cidade, uf, island)
SELECT customer_unique_id, (row_number() OVER person)::INT AS ordem, cidade, uf, desde, lead(desde) OVER person AS ate, pedidos
FROM stays WINDOW person AS (PARTITION BY customer_unique_id ORDER BY first)
