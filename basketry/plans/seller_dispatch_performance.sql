-- Items handed to the carrier per seller, and those handed over after the seller's deadline.
SELECT i.seller_id, count(*) AS itens_enviados, count(DISTINCT i.order_id) AS pedidos,
       count(*) FILTER (WHERE o.data_envio_transportadora > i.shipping_limit_date) AS itens_enviados_com_atraso,
       ((20000 * count(*) FILTER (WHERE o.data_envio_transportadora > i.shipping_limit_date) + count(*))
         // (2 * count(*))) / 100.0 AS percentual_atraso_envio
FROM order_items i JOIN order_headers o ON i.order_id = o.order_id
WHERE i.seller_id IS NOT NULL AND i.shipping_limit_date IS NOT NULL AND o.data_envio_transportadora IS NOT NULL
GROUP BY i.seller_id
