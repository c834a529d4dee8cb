-- Persons recorded under more than one (city, state) pair.
SELECT customer_unique_id, count(DISTINCT (customer_city, customer_state)) AS n_locais, count(*) AS n_registros
FROM order_customers WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id HAVING count(DISTINCT (customer_city, customer_state)) >= 2
ORDER BY n_locais DESC, customer_unique_id
