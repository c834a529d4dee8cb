"""The order-level sales fact and the reports read from it.

``order_fact`` joins each order to its customer, its item rollup and its
payment rollup.  The original sales view joined items and payments row by row
before summing, so every item total is multiplied by the order's number of
payment rows (P) and every payment total by its number of item rows (N).
``totals="fan_out"`` reproduces those inflated totals exactly (they are
what existing dashboards show); ``totals="exact"`` gives the true totals and
feeds customer analytics.  ``how="left"`` keeps every order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import cents, from_cents, month_of, round_ratio, sum_cents, whole_days
from basketry.operators.rollups import item_rollup, payment_rollup

FACT_COLUMNS = [
    "id_pedido", "id_cliente_pedido", "id_unico_cliente", "uf_cliente", "cidade_cliente",
    "status_pedido", "data_compra", "data_aprovacao_pagamento", "data_envio_transportadora",
    "data_entrega_cliente", "prazo_estimado_entrega", "dias_entrega_real", "dias_atraso",
    "total_itens_comprados", "faturamento_produtos", "custo_frete", "valor_total_pedido_calculado",
    "valor_efetivamente_pago", "formas_pagamento", "numero_max_parcelas",
]

LATE = "Com Atraso"
ON_TIME = "No Prazo"
NO_DELIVERY = "Sem informação de entrega / Retido"


def order_fact(orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame,
               totals: str = "fan_out", how: str = "inner") -> DataFrame:
    """One row per order with customer, dates, delivery days, totals and payment methods.

    ``how="inner"`` keeps orders that have a customer, an item and a payment;
    ``how="left"`` keeps every order, with NULL columns for what is missing
    (no items: 0 items and NULL item totals; a missing side multiplies by 1).
    Keys compare exactly; NULL keys match nothing.
    """
    return order_fact_of(orders, customers, item_rollup(items), payment_rollup(payments), totals, how)


def order_fact_of(orders: DataFrame, customers: DataFrame, item_roll: DataFrame, payment_roll: DataFrame,
                  totals: str = "fan_out", how: str = "inner") -> DataFrame:
    """``order_fact`` from per-order rollups (``item_rollup`` / ``payment_rollup``), so several
    variants can share one pass over the item and payment tables."""
    if totals not in ("fan_out", "exact"):
        raise ValueError("totals must be 'fan_out' or 'exact'")
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    header_cols = ["order_id", "customer_id", "status_pedido", "data_compra",
                   "data_aprovacao_pagamento", "data_envio_transportadora",
                   "data_entrega_cliente", "prazo_estimado_entrega"]
    customer_cols = ["customer_id", "customer_unique_id", "customer_state", "customer_city"]
    joined = (orders.select(*header_cols)
              .join(item_roll, "order_id", how)
              .join(payment_roll, "order_id", how)
              .join(customers.select(*customer_cols), "customer_id", how))
    return fact_columns(joined, totals)


def fact_columns(joined: DataFrame, totals: str) -> DataFrame:
    """The fact's columns from one row per order with its header, customer and rollups."""
    if totals == "fan_out":
        p_mult = F.coalesce(F.col("payment_rows"), F.lit(1))
        n_mult = F.coalesce(F.col("item_rows"), F.lit(1))
    else:
        p_mult = n_mult = F.lit(1)
    price_c = F.col("price_cents") * p_mult
    freight_c = F.col("freight_cents") * p_mult
    return joined.select(
        F.col("order_id").alias("id_pedido"),
        F.col("customer_id").alias("id_cliente_pedido"),
        F.col("customer_unique_id").alias("id_unico_cliente"),
        F.col("customer_state").alias("uf_cliente"),
        F.col("customer_city").alias("cidade_cliente"),
        "status_pedido", "data_compra", "data_aprovacao_pagamento", "data_envio_transportadora",
        "data_entrega_cliente", "prazo_estimado_entrega",
        whole_days("data_compra", "data_entrega_cliente").alias("dias_entrega_real"),
        F.greatest(F.lit(0), whole_days("prazo_estimado_entrega", "data_entrega_cliente")).alias("dias_atraso"),
        (F.coalesce(F.col("item_ids"), F.lit(0)) * p_mult).cast("int").alias("total_itens_comprados"),
        from_cents(price_c).alias("faturamento_produtos"),
        from_cents(freight_c).alias("custo_frete"),
        from_cents(price_c + freight_c).alias("valor_total_pedido_calculado"),
        from_cents(F.col("paid_cents") * n_mult).alias("valor_efetivamente_pago"),
        F.col("payment_types").alias("formas_pagamento"),
        F.col("max_installments").cast("int").alias("numero_max_parcelas"),
    )


def delivery_outcome(fact: DataFrame) -> DataFrame:
    """Adds ``situacao_logistica``: late (a whole day or more), on time, or no delivery time."""
    return fact.withColumn(
        "situacao_logistica",
        F.when(F.col("dias_atraso") > 0, LATE)
        .when(F.col("dias_entrega_real").isNotNull(), ON_TIME)
        .otherwise(NO_DELIVERY))


def monthly_sales(fact: DataFrame, *by: str) -> DataFrame:
    """Orders and estimated product revenue per purchase month (within each ``by``), in month order.

    Revenue sums the fact's ``faturamento_produtos``, so it keeps whatever
    multiplier the fact carries.  The fact has one row per order, so counting
    its rows counts distinct orders.
    """
    return (fact.groupBy(*by, month_of("data_compra").alias("ano_mes"))
            .agg(F.count("id_pedido").cast("int").alias("total_pedidos"),
                 from_cents(sum_cents("faturamento_produtos")).alias("faturamento_estimado"))
            .orderBy(F.asc_nulls_last("ano_mes")))


def orders_by_hour(fact: DataFrame) -> DataFrame:
    """Orders per hour of purchase and customer state, most frequent first."""
    return (fact.groupBy(F.hour("data_compra").cast("int").alias("hora_do_dia"),
                         F.col("uf_cliente").alias("estado_cliente"))
            .agg(F.count(F.lit(1)).cast("int").alias("quantidade_pedidos"))
            .orderBy(F.desc("quantidade_pedidos"), F.asc_nulls_first("hora_do_dia"),
                     F.asc_nulls_first("estado_cliente")))


def delay_by_status(fact: DataFrame) -> DataFrame:
    """Orders per status and delivery outcome (late, on time, no delivery information)."""
    return (delivery_outcome(fact).groupBy("status_pedido", "situacao_logistica")
            .agg(F.count(F.lit(1)).cast("int").alias("total_pedidos")))


def dashboard_kpis(fact: DataFrame) -> DataFrame:
    """One row of headline figures over an exact-total fact."""
    row = fact.agg(
        F.count(F.lit(1)).alias("pedidos"),
        F.count_distinct("id_unico_cliente").alias("clientes"),
        sum_cents("faturamento_produtos").alias("_fat"),
        sum_cents("valor_efetivamente_pago").alias("_pago"),
        F.count("dias_entrega_real").alias("entregues"),
        F.count_if(F.col("dias_atraso") > 0).alias("_late"),
    )
    return row.select(
        "pedidos", "clientes",
        from_cents("_fat").alias("faturamento_produtos"),
        from_cents("_pago").alias("valor_pago"),
        F.try_divide(F.col("_pago").cast("double"), F.col("pedidos") * F.lit(100.0)).alias("ticket_medio"),
        "entregues",
        F.when(F.col("entregues") > 0,
               F.col("_late") * F.lit(100.0) / F.col("entregues")).alias("percentual_atraso"),
    )


def state_delivery_performance(fact: DataFrame) -> DataFrame:
    """Per customer state: orders, deliveries, mean delivery days, late orders and delay."""
    late = F.col("dias_atraso") > 0
    agg = fact.groupBy("uf_cliente").agg(
        F.count(F.lit(1)).alias("pedidos"),
        F.count("dias_entrega_real").alias("entregues"),
        F.sum("dias_entrega_real").alias("_dias"),
        F.count_if(late).alias("atrasados"),
        F.sum(F.when(late, F.col("dias_atraso"))).alias("_atraso"),
    )
    return agg.select(
        "uf_cliente", "pedidos", "entregues",
        F.try_divide(F.col("_dias").cast("double"), F.col("entregues")).alias("media_dias_entrega"),
        "atrasados",
        F.when(F.col("entregues") > 0, F.col("atrasados") * F.lit(100.0) / F.col("entregues"))
        .alias("percentual_atraso"),
        F.when(F.col("atrasados") > 0, F.col("_atraso") / F.col("atrasados")).alias("media_dias_atraso"),
    )


def payment_reconciliation(fact: DataFrame) -> DataFrame:
    """Orders whose amount paid differs from items plus freight, or lacks either, with the gap."""
    gap_cents = cents("valor_efetivamente_pago") - cents("valor_total_pedido_calculado")
    diff = round_ratio(gap_cents, F.lit(100))
    return (fact.select("id_pedido", "valor_total_pedido_calculado", "valor_efetivamente_pago",
                        diff.alias("diferenca"))
            .where(F.col("diferenca").isNull() | (F.col("diferenca") != 0))
            .withColumn("situacao", F.when(F.col("diferenca").isNull(), "sem valor")
                        .when(F.col("diferenca") > 0, "pago a maior").otherwise("pago a menor")))


def monthly_buyers_approx(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per purchase month (HyperLogLog++, relative error ``rsd``)."""
    return (fact.groupBy(month_of("data_compra").alias("ano_mes"))
            .agg(F.approx_count_distinct("id_unico_cliente", rsd).alias("clientes_aprox")))
