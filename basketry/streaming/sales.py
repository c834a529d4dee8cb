"""The sales fact and the monthly report, kept current while orders, customers, items and payments arrive.

One row per order gathers what has arrived of it: its header, its customer and
running totals of its items and payments.  All of these only ever grow or fill
up, so rows may come in any order and batch.  Orders lie in buckets by order_id
and customers in buckets by customer_id; a batch reads and rewrites those that
its rows fall into.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions import from_cents, sum_cents
from basketry.operators.keyed_table import KeyedTable
from basketry.operators.publish import publish_once
from basketry.operators.rollups import item_rollup, payment_rollup
from basketry.plans.orders import fact_columns, monthly_sales
from basketry.sources.tables import RAW_SCHEMAS

TABLES = ["order_headers", "order_customers", "order_items", "order_payments"]
_HEADER = RAW_SCHEMAS["order_headers"].names[1:]
_PERSON = ["customer_unique_id", "customer_state", "customer_city"]
_PERSON_TYPE = f"struct<{','.join(f'{c}:string' for c in _PERSON)}>"
_HEADER_TYPE = f"struct<{','.join(f'{f.name}:{f.dataType.simpleString()}' for f in RAW_SCHEMAS['order_headers'].fields[1:])}>"
_TOTALS = ["item_rows", "item_ids", "price_cents", "freight_cents", "payment_rows", "paid_cents"]
_ORDER = (f"order_id string, header {_HEADER_TYPE}, person {_PERSON_TYPE}, {', '.join(f'{c} long' for c in _TOTALS)}, "
          "types array<string>, max_installments long")
_MONTHS = "part int, version long, months array<struct<ano_mes:string,total_pedidos:int,faturamento_estimado:double>>"


def _orders(spark: SparkSession, root: str, buckets: int = 64) -> KeyedTable:
    return KeyedTable(spark, f"{root}/orders", ["order_id"], _ORDER, buckets)


def _months(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/months", ["part"], _MONTHS, 1)


def _gathered(rows: DataFrame) -> DataFrame:
    """One row per order from partial ones."""
    types = F.array_sort(F.array_distinct(F.flatten(F.collect_list("types"))))
    return rows.groupBy("order_id").agg(
        F.max("header").alias("header"), F.max("person").alias("person"), *(F.sum(c).alias(c) for c in _TOTALS),
        types.alias("types"), F.max("max_installments").alias("max_installments"))


def _fact(orders: DataFrame, totals: str) -> DataFrame:
    """The sales fact of orders of which all four parts have arrived."""
    whole = orders.where("header is not null and person is not null and item_rows is not null and payment_rows is not null")
    types = F.when(F.size("types") > 0, F.array_join("types", ", "))
    return fact_columns(whole.select("*", "header.*", "person.*", types.alias("payment_types")), totals)


def _placed(spark: SparkSession, root: str, headers: DataFrame, customers: DataFrame, batch_id: int, buckets: int) -> DataFrame:
    """Orders whose customer is known since this batch, whichever of the two came first."""
    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy("customer_id", "order_id").agg(F.max("person").alias("person"))

    table = KeyedTable(spark, f"{root}/customers", ["customer_id"], f"customer_id string, order_id string, person {_PERSON_TYPE}", buckets)
    arrived = (headers.select("customer_id", "order_id", F.lit(None).cast(_PERSON_TYPE).alias("person"))
               .union(customers.select("customer_id", F.lit(None).cast("string"), F.struct(*_PERSON)))
               .where(F.col("customer_id").isNotNull()))
    merged, _ = table.merge(arrived, combine, batch_id)
    near = merged.join(arrived.select("customer_id").distinct(), "customer_id", "left_semi")
    persons = near.where(F.col("person").isNotNull()).select("customer_id", "person")
    return near.where(F.col("order_id").isNotNull()).select("customer_id", "order_id").join(persons, "customer_id").drop("customer_id")


def merge_arrivals(spark: SparkSession, root: str, arrived: dict[str, DataFrame], batch_id: int, buckets: int = 64,
                   publish_to: str | None = None) -> None:
    """Merge the rows of one micro-batch, given by table, into the orders below ``root``.

    With ``publish_to``, the months of the touched buckets are counted anew and
    the whole monthly report is published there, once for each batch.
    """
    headers, customers, items, payments = (arrived[t] for t in TABLES)
    paid = payment_rollup(payments, F.collect_set("payment_type").alias("types"))
    changes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        spark.createDataFrame([], _ORDER),
        headers.select("order_id", F.struct(*_HEADER).alias("header")),
        _placed(spark, root, headers, customers, batch_id, buckets),
        item_rollup(items).select("order_id", "item_rows", "item_ids", "price_cents", "freight_cents"),
        paid.select("order_id", "payment_rows", "paid_cents", "types", "max_installments")]).where(F.col("order_id").isNotNull())
    table = _orders(spark, root, buckets)
    merged, touched = table.merge(changes, _gathered, batch_id)
    if publish_to is None or not touched:
        return
    version, part = F.lit(batch_id).cast("long"), F.pmod(F.xxhash64("id_pedido"), F.lit(table.buckets)).cast("int")
    counted = (monthly_sales(_fact(merged, "fan_out").withColumn("part", part), "part")
               .groupBy("part").agg(F.collect_list(F.struct("ano_mes", "total_pedidos", "faturamento_estimado")).alias("months"))
               .select("part", version.alias("version"), "months"))
    months = _months(spark, root)
    months.merge(counted, lambda rows: rows.groupBy("part").agg(F.max("version").alias("version"), F.max_by("months", "version").alias("months")),
                 batch_id)
    report = (months.read().select(F.inline("months")).groupBy("ano_mes")
              .agg(F.sum("total_pedidos").cast("int").alias("total_pedidos"),
                   from_cents(sum_cents("faturamento_estimado")).alias("faturamento_estimado")))
    publish_once(report, publish_to, "monthly_sales", f"{root}#{batch_id}")


def current_fact(spark: SparkSession, root: str, totals: str = "exact") -> DataFrame:
    """The sales fact of everything that has arrived, as ``order_fact`` gives it."""
    return _fact(_orders(spark, root).read(), totals)
