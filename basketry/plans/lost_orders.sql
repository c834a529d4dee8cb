-- Each order the sales fact drops, with what it lacks.
WITH f AS (
  SELECT o.order_id, o.status_pedido, o.data_compra,
         NOT EXISTS (SELECT 1 FROM order_customers c WHERE c.customer_id = o.customer_id) AS sem_cliente,
         NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id) AS sem_itens,
         NOT EXISTS (SELECT 1 FROM order_payments p WHERE p.order_id = o.order_id) AS sem_pagamento
  FROM order_headers o
)
SELECT * FROM f WHERE sem_cliente OR sem_itens OR sem_pagamento
