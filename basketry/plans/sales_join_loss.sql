-- Orders the sales fact loses, by what they lack.
WITH f AS (
  SELECT o.order_id, o.status_pedido, o.data_compra,
         NOT EXISTS (SELECT 1 FROM order_customers c WHERE c.customer_id = o.customer_id) AS sem_cliente,
         NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id) AS sem_itens,
         NOT EXISTS (SELECT 1 FROM order_payments p WHERE p.order_id = o.order_id) AS sem_pagamento
  FROM order_headers o
)
SELECT count(*) AS total_pedidos, count(*) FILTER (WHERE sem_cliente) AS sem_cliente,
       count(*) FILTER (WHERE sem_itens) AS sem_itens, count(*) FILTER (WHERE sem_pagamento) AS sem_pagamento,
       count(*) FILTER (WHERE CAST(sem_cliente AS INT) + CAST(sem_itens AS INT) + CAST(sem_pagamento AS INT) >= 2) AS sem_mais_de_um,
       count(*) FILTER (WHERE sem_cliente OR sem_itens OR sem_pagamento) AS perdidos,
       count(*) FILTER (WHERE NOT (sem_cliente OR sem_itens OR sem_pagamento)) AS mantidos
FROM f
