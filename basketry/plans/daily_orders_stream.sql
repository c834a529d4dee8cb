-- Orders and delivered orders per purchase day once every order row has arrived.
SELECT CAST(data_compra AS DATE) AS data, count(*) AS pedidos,
       count(*) FILTER (WHERE status_pedido = 'delivered') AS entregues
FROM order_headers GROUP BY 1
