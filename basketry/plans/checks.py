"""Quality and migration jobs wired to the order tables.

The generic checks live in ``basketry.operators.quality`` and
``basketry.operators.migration``; this module names the relations, natural
keys and type targets of the order data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import quality
from basketry.operators.migration import cast_audit as audit_columns
from basketry.operators.migration import column_snapshot as snapshot_columns
from basketry.operators.migration import migrate_table
from basketry.sources.tables import MIGRATION_TARGETS, OrderTables

# (name, left table, left key, right table, right key) of every join the marts use.
RELATIONS = [
    ("order_headers", "customer_id", "order_customers", "customer_id"),
    ("order_headers", "order_id", "order_items", "order_id"),
    ("order_headers", "order_id", "order_payments", "order_id"),
    ("order_items", "product_id", "product_catalog", "product_id"),
    ("order_headers", "order_id", "order_reviews", "order_id"),
]

# (child table, child key, parent table, parent key) checked for damaged keys.
CHILD_PARENT = [
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
    ("order_headers", "customer_id", "order_customers", "customer_id"),
    ("order_items", "product_id", "product_catalog", "product_id"),
]

NATURAL_KEYS = {
    "order_headers": ["order_id"],
    "order_customers": ["customer_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "product_catalog": ["product_id"],
    "order_reviews": ["review_id", "order_id"],
}

SNAPSHOT_COLUMNS = {
    "order_items": ["order_item_id", "price", "freight_value"],
    "order_payments": ["payment_sequential", "payment_installments", "payment_value"],
    "product_catalog": ["product_name_length", "product_description_length", "product_weight_g",
                        "product_length_cm", "product_height_cm", "product_width_cm"],
}


def by_name(t: OrderTables) -> dict[str, DataFrame]:
    return {"order_headers": t.orders, "order_customers": t.customers, "order_items": t.items,
            "order_payments": t.payments, "product_catalog": t.products, "order_reviews": t.reviews}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def join_coverage(t: OrderTables) -> DataFrame:
    """Row counts of both sides and of the inner join for every join the marts use."""
    tables = by_name(t)
    parts = []
    for lt, lk, rt, rk in RELATIONS:
        name = f"{lt}.{lk}={rt}.{rk}"
        parts.append(quality.join_coverage(tables[lt].select(lk), tables[rt].select(rk), lk, rk)
                     .select(F.lit(name).alias("relation"), "*"))
    return _union(parts)


def order_presence(t: OrderTables) -> DataFrame:
    """Order headers flagged by what they lack: a customer row, item rows, payment rows."""
    base = t.orders.select("order_id", "customer_id", "status_pedido", "data_compra")
    base = quality.has_match(base, "customer_id", t.customers, "customer_id", "_c")
    base = quality.has_match(base, "order_id", t.items, "order_id", "_i")
    base = quality.has_match(base, "order_id", t.payments, "order_id", "_p")
    return base.select("order_id", "status_pedido", "data_compra",
                       (~F.col("_c")).alias("sem_cliente"), (~F.col("_i")).alias("sem_itens"),
                       (~F.col("_p")).alias("sem_pagamento"))


def sales_join_loss(t: OrderTables) -> DataFrame:
    """One row explaining the orders the sales fact loses, and their overlap."""
    loss = quality.join_loss_attribution(t.orders.select("order_id", "customer_id"), {
        "cliente": (t.customers, "customer_id", "customer_id"),
        "itens": (t.items, "order_id", "order_id"),
        "pagamento": (t.payments, "order_id", "order_id"),
    })
    return loss.select(F.col("total").alias("total_pedidos"), F.col("missing_cliente").alias("sem_cliente"),
                       F.col("missing_itens").alias("sem_itens"), F.col("missing_pagamento").alias("sem_pagamento"),
                       F.col("overlap").alias("sem_mais_de_um"), F.col("lost").alias("perdidos"),
                       F.col("kept").alias("mantidos"))


def lost_orders(t: OrderTables) -> DataFrame:
    """Each order the sales fact drops, with what it lacks."""
    return order_presence(t).where(F.col("sem_cliente") | F.col("sem_itens") | F.col("sem_pagamento"))


def key_mismatch_diagnosis(t: OrderTables) -> DataFrame:
    """Unmatched child keys by cause (null, whitespace, case, truncation, absent) for each relation."""
    tables = by_name(t)
    return quality.key_mismatch_by_relation([
        (f"{ct}.{ck}->{pt}.{pk}", tables[ct], ck, tables[pt], pk) for ct, ck, pt, pk in CHILD_PARENT])


def duplicate_key_report(t: OrderTables) -> DataFrame:
    """Per table: repeated rows, NULL key parts, repeated and conflicting natural keys."""
    tables = by_name(t)
    parts = []
    for name, key in NATURAL_KEYS.items():
        parts.append(quality.duplicate_keys(tables[name], key)
                     .select(F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("key_columns"), "*"))
    return _union(parts)


def cast_audit(t: OrderTables) -> DataFrame:
    """Audit of the planned type migration of items, payments and products."""
    tables = by_name(t)
    return _union([audit_columns(tables[name], targets, name) for name, targets in MIGRATION_TARGETS.items()])


def column_snapshot(t: OrderTables) -> DataFrame:
    """Row count, sum, mean and NULL count of every numeric column of items, payments, products."""
    tables = by_name(t)
    return _union([snapshot_columns(tables[name], cols, name) for name, cols in SNAPSHOT_COLUMNS.items()])


def migrate(spark: SparkSession, t: OrderTables, table: str, root: str) -> DataFrame:
    """Verified type migration of one table (items, payments or products), published below ``root``."""
    return migrate_table(spark, by_name(t)[table], root, MIGRATION_TARGETS[table],
                         SNAPSHOT_COLUMNS[table], table)
