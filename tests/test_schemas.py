"""Column names and types of every job: the interface dashboards and downstream jobs rely on."""

import pytest

from basketry import jobs

SCHEMAS = {
    "first_order_retention": "situacao_logistica string, nota smallint, clientes bigint, retornaram bigint, percentual_retorno double",
    "risk_movements": "mes string, classe_anterior string, classe_atual string, clientes bigint",
    "winback_recommendations": "customer_unique_id string, posicao int, product_id string, pontos bigint",
    "churn_model": "customer_unique_id string, conjunto string, retornou boolean, probabilidade double",
    "silver_standardisation": (
        "table_name string, column_name string, valor_original string, valor_padrao string, n_rows bigint"
    ),
    "type_policy_migration": (
        "table_name string, column_name string, role string, type_before string, type_after string, n_fail bigint, "
        "rows_before bigint, rows_after bigint, nulls_before bigint, nulls_after bigint, migrated boolean"
    ),
    "key_repair": "relation string, child_key string, parent_key string, cause string, n_rows bigint",
    "product_affinity": (
        "produto_a string, produto_b string, pedidos_juntos bigint, pedidos_a bigint, pedidos_b bigint, lift double"
    ),
    "customer_location_history": (
        "customer_unique_id string, ordem int, cidade string, uf string, desde timestamp_ntz, "
        "ate timestamp_ntz, pedidos bigint"
    ),
    "churn_backtest": (
        "r_score int, m_score int, em_risco boolean, clientes bigint, retornaram bigint, "
        "percentual_retorno double, valor_posterior double"
    ),
    "review_text_quality": (
        "situacao_logistica string, avaliacoes bigint, com_mensagem bigint, percentual_com_mensagem double, "
        "media_caracteres double"
    ),
    "customer_segments_summary": (
        "segment int, pessoas bigint, media_recencia_dias double, media_frequencia double, "
        "media_gasto double, percentual_vip_em_risco double"
    ),
    "order_fact": (
        "id_pedido string, id_cliente_pedido string, id_unico_cliente string, uf_cliente string, "
        "cidade_cliente string, status_pedido string, data_compra timestamp_ntz, "
        "data_aprovacao_pagamento timestamp_ntz, data_envio_transportadora timestamp_ntz, "
        "data_entrega_cliente timestamp_ntz, prazo_estimado_entrega timestamp_ntz, "
        "dias_entrega_real int, dias_atraso int, total_itens_comprados int, "
        "faturamento_produtos double, custo_frete double, valor_total_pedido_calculado double, "
        "valor_efetivamente_pago double, formas_pagamento string, numero_max_parcelas int"
    ),
    "order_fact_exact": (
        "id_pedido string, id_cliente_pedido string, id_unico_cliente string, uf_cliente string, "
        "cidade_cliente string, status_pedido string, data_compra timestamp_ntz, "
        "data_aprovacao_pagamento timestamp_ntz, data_envio_transportadora timestamp_ntz, "
        "data_entrega_cliente timestamp_ntz, prazo_estimado_entrega timestamp_ntz, "
        "dias_entrega_real int, dias_atraso int, total_itens_comprados int, "
        "faturamento_produtos double, custo_frete double, valor_total_pedido_calculado double, "
        "valor_efetivamente_pago double, formas_pagamento string, numero_max_parcelas int"
    ),
    "order_fact_left": (
        "id_pedido string, id_cliente_pedido string, id_unico_cliente string, uf_cliente string, "
        "cidade_cliente string, status_pedido string, data_compra timestamp_ntz, "
        "data_aprovacao_pagamento timestamp_ntz, data_envio_transportadora timestamp_ntz, "
        "data_entrega_cliente timestamp_ntz, prazo_estimado_entrega timestamp_ntz, "
        "dias_entrega_real int, dias_atraso int, total_itens_comprados int, "
        "faturamento_produtos double, custo_frete double, valor_total_pedido_calculado double, "
        "valor_efetivamente_pago double, formas_pagamento string, numero_max_parcelas int"
    ),
    "monthly_sales": "ano_mes string, total_pedidos int, faturamento_estimado double",
    "orders_by_hour": "hora_do_dia int, estado_cliente string, quantidade_pedidos int",
    "delay_by_status": "status_pedido string, situacao_logistica string, total_pedidos int",
    "dashboard_kpis": (
        "pedidos bigint, clientes bigint, faturamento_produtos double, valor_pago double, "
        "ticket_medio double, entregues bigint, percentual_atraso double"
    ),
    "state_delivery_performance": (
        "uf_cliente string, pedidos bigint, entregues bigint, media_dias_entrega double, "
        "atrasados bigint, percentual_atraso double, media_dias_atraso double"
    ),
    "payment_reconciliation": (
        "id_pedido string, valor_total_pedido_calculado double, valor_efetivamente_pago double, "
        "diferenca double, situacao string"
    ),
    "monthly_buyers_approx": "ano_mes string, clientes_aprox bigint",
    "item_outliers": (
        "order_id string, order_item_id double, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price double, freight_value double, "
        "motivo_outlier string, teto_preco double, teto_frete double"
    ),
    "item_outliers_approx": (
        "order_id string, order_item_id double, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price double, freight_value double, "
        "motivo_outlier string, teto_preco double, teto_frete double"
    ),
    "price_quantiles_approx": "column_name string, percentile double, value double",
    "order_baskets": (
        "order_id string, customer_id string, customer_unique_id string, status_pedido string, "
        "data_compra timestamp_ntz, total_items bigint, unique_products bigint, "
        "total_produtos double, total_frete double, valor_total_gasto double, "
        "has_multiple_items boolean"
    ),
    "freight_share": (
        "order_id string, total_itens_pedido bigint, total_produtos double, total_frete double, "
        "valor_total_pedido double, percentual_frete_proporcional double"
    ),
    "basket_size_distribution": "quantidade_itens int, quantidade_pedidos int, percentual double",
    "basket_size_summary": (
        "total_pedidos int, media_itens_por_pedido double, menor_carrinho int, maior_carrinho int, "
        "pedidos_multiplos_itens int, percentual_multiplos_itens double"
    ),
    "category_revenue": (
        "categoria_produto string, quantidade_vendas bigint, receita_total_produtos double, "
        "preco_medio_produto double"
    ),
    "category_monthly_revenue": (
        "ano_mes string, categoria_produto string, quantidade_vendas bigint, itens bigint, "
        "receita_total_produtos double"
    ),
    "product_price_distribution": (
        "media double, mediana double, q1 double, q3 double, minimo double, maximo double"
    ),
    "product_price_distribution_approx": (
        "media double, mediana double, q1 double, q3 double, minimo double, maximo double"
    ),
    "top_sellers_by_revenue": "posicao int, seller_id string, receita double, itens bigint, pedidos bigint",
    "seller_buyers_approx": "seller_id string, itens bigint, clientes_aprox bigint",
    "payment_method_mix": (
        "payment_type string, pagamentos bigint, pedidos bigint, valor_total double, "
        "valor_medio double, media_parcelas double"
    ),
    "seller_dispatch_performance": (
        "seller_id string, itens_enviados bigint, pedidos bigint, itens_enviados_com_atraso bigint, "
        "percentual_atraso_envio double"
    ),
    "cart_patterns": (
        "customer_unique_id string, total_pedidos bigint, total_itens_comprados bigint, "
        "total_categorias_exploradas bigint, media_itens_por_pedido double, "
        "ticket_medio_cliente double, padrao_comportamental_carrinho string"
    ),
    "customer_cart_averages": (
        "customer_unique_id string, total_pedidos bigint, total_itens bigint, "
        "media_itens_por_pedido double, ticket_medio double"
    ),
    "repeat_customers": (
        "customer_unique_id string, customer_city string, customer_state string, total_pedidos int, "
        "gasto_total double, ticket_medio double, primeira_compra date, ultima_compra date, "
        "dias_como_cliente int, classificacao string"
    ),
    "multi_city_customers": "customer_unique_id string, n_locais bigint, n_registros bigint",
    "purchase_cohorts": (
        "coorte string, meses_desde_primeira int, clientes_ativos bigint, clientes_coorte bigint, "
        "percentual_retencao double"
    ),
    "customer_recency": "id_unico_cliente string, data_ultima_compra timestamp_ntz, dias_de_recencia int",
    "revenue_concentration": "grupo string, percentual_receita double",
    "rfm_features": (
        "customer_unique_id string, last_purchase timestamp_ntz, recency_days int, frequency bigint, "
        "monetary double, r_score int, f_score int, m_score int"
    ),
    "vip_at_risk": (
        "customer_unique_id string, last_purchase timestamp_ntz, recency_days int, frequency bigint, "
        "monetary double, r_score int, f_score int, m_score int"
    ),
    "customer_profile": (
        "customer_unique_id string, recency_days int, frequency bigint, monetary double, "
        "r_score int, f_score int, m_score int, padrao_comportamental_carrinho string, "
        "ticket_medio_cliente double, total_itens bigint, ticket_medio double"
    ),
    "customer_segments": (
        "customer_unique_id string, z_recency double, z_frequency double, z_monetary double, "
        "segment int"
    ),
    "silhouette_by_k": "k int, silhouette double",
    "churn_segmentation": (
        "customer_unique_id string, last_purchase timestamp_ntz, recency_days int, frequency bigint, "
        "monetary double, r_score int, f_score int, m_score int, segment int"
    ),
    "segment_scoring": (
        "customer_unique_id string, z_recency double, z_frequency double, z_monetary double, "
        "segment int"
    ),
    "review_upsert": (
        "review_id string, order_id string, review_score smallint, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp_ntz, "
        "review_answer_timestamp timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "review_delay_impact": (
        "situacao_logistica string, avaliacoes bigint, nota_media double, "
        "percentual_nota_baixa double"
    ),
    "join_coverage": (
        "relation string, left_rows bigint, right_rows bigint, joined_rows bigint, "
        "left_unmatched bigint, right_unmatched bigint, all_equal boolean"
    ),
    "sales_join_loss": (
        "total_pedidos bigint, sem_cliente bigint, sem_itens bigint, sem_pagamento bigint, "
        "sem_mais_de_um bigint, perdidos bigint, mantidos bigint"
    ),
    "lost_orders": (
        "order_id string, status_pedido string, data_compra timestamp_ntz, sem_cliente boolean, "
        "sem_itens boolean, sem_pagamento boolean"
    ),
    "key_mismatch_diagnosis": "relation string, cause string, n_rows bigint, n_keys bigint",
    "duplicate_key_report": (
        "table_name string, key_columns string, row_count bigint, distinct_rows bigint, "
        "null_key_rows bigint, distinct_keys bigint, repeated_keys bigint, conflicting_keys bigint"
    ),
    "cast_audit": (
        "table_name string, column_name string, current_type string, target_type string, "
        "n_rows bigint, n_null bigint, n_fail bigint, n_lossy bigint"
    ),
    "column_snapshot": (
        "table_name string, column_name string, row_count bigint, sum_value double, "
        "mean_value double, null_count bigint"
    ),
    "items_type_migration": (
        "column_name string, type_before string, type_after string, rows_before bigint, "
        "rows_after bigint, nulls_before bigint, nulls_after bigint, sum_before double, "
        "sum_after double, mean_before double, mean_after double, passed boolean, migrated boolean"
    ),
    "payments_type_migration": (
        "column_name string, type_before string, type_after string, rows_before bigint, "
        "rows_after bigint, nulls_before bigint, nulls_after bigint, sum_before double, "
        "sum_after double, mean_before double, mean_after double, passed boolean, migrated boolean"
    ),
    "products_type_migration": (
        "column_name string, type_before string, type_after string, rows_before bigint, "
        "rows_after bigint, nulls_before bigint, nulls_after bigint, sum_before double, "
        "sum_after double, mean_before double, mean_after double, passed boolean, migrated boolean"
    ),
    "marts_rebuild": "mart string, row_count bigint",
    "silver_ingest": "table_name string, motivo string, n_rows bigint",
    "review_upsert_stream": (
        "review_id string, order_id string, review_score smallint, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp_ntz, "
        "review_answer_timestamp timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "payments_dedup_stream": (
        "order_id string, payment_sequential bigint, payment_type string, "
        "payment_installments bigint, payment_value double"
    ),
    "daily_orders_stream": "data date, pedidos bigint, entregues bigint",
    "order_fact_stream": (
        "id_pedido string, id_cliente_pedido string, id_unico_cliente string, uf_cliente string, "
        "cidade_cliente string, status_pedido string, data_compra timestamp_ntz, "
        "data_aprovacao_pagamento timestamp_ntz, data_envio_transportadora timestamp_ntz, "
        "data_entrega_cliente timestamp_ntz, prazo_estimado_entrega timestamp_ntz, "
        "dias_entrega_real int, dias_atraso int, total_itens_comprados int, "
        "faturamento_produtos double, custo_frete double, valor_total_pedido_calculado double, "
        "valor_efetivamente_pago double, formas_pagamento string, numero_max_parcelas int"
    ),
    "monthly_sales_stream": "ano_mes string, total_pedidos int, faturamento_estimado double",
}


# Jobs that rebuild every mart have their schema checked where they already run.
REBUILDING = {"marts_rebuild", "items_type_migration"}


@pytest.mark.parametrize("name", sorted(set(SCHEMAS) - REBUILDING))
def test_job_schema(spark, data_dir, name):
    df = getattr(jobs, f"run_{name}")(spark, f"{data_dir}/sf0.001")
    assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields) == SCHEMAS[name]
