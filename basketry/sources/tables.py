"""Declared schemas of the six order tables and readers that apply them.

Tables are read with an explicit schema, never inferred, so a file whose
column types drifted fails loudly instead of silently changing a mart.  The
raw schemas are the types as the cleaned layer delivers them (counters and
product measures still ``bigint``); the migrated schemas are the types after
the column-type migration (``order_item_id`` double, payment counters and
product measures int).  Every column is nullable: no constraint is declared.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketry.operators.type_policy import TypePolicy

_S = T.StringType()
_TS = T.TimestampNTZType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "order_headers": _schema(
        ("order_id", _S), ("customer_id", _S), ("status_pedido", _S),
        ("data_compra", _TS), ("data_aprovacao_pagamento", _TS),
        ("data_envio_transportadora", _TS), ("data_entrega_cliente", _TS),
        ("prazo_estimado_entrega", _TS)),
    "order_customers": _schema(
        ("customer_id", _S), ("customer_unique_id", _S), ("customer_zip_code_prefix", _S),
        ("customer_city", _S), ("customer_state", _S)),
    "order_items": _schema(
        ("order_id", _S), ("order_item_id", _L), ("product_id", _S), ("seller_id", _S),
        ("shipping_limit_date", _TS), ("price", _D), ("freight_value", _D)),
    "order_payments": _schema(
        ("order_id", _S), ("payment_sequential", _L), ("payment_type", _S),
        ("payment_installments", _L), ("payment_value", _D)),
    "product_catalog": _schema(
        ("product_id", _S), ("product_category_name", _S), ("product_name_length", _L),
        ("product_description_length", _L), ("product_weight_g", _L), ("product_length_cm", _L),
        ("product_height_cm", _L), ("product_width_cm", _L)),
    "order_reviews": _schema(
        ("review_id", _S), ("order_id", _S), ("review_score", T.ShortType()),
        ("review_comment_title", _S), ("review_comment_message", _S),
        ("review_creation_date", _TS), ("review_answer_timestamp", _TS),
        ("created_at", _TS), ("updated_at", _TS)),
}

# Target types of the column-type migration: identifiers and categories stay
# text, counters become int, measures stay double.  order_item_id becomes a
# double, as the executed migration of the items table did.
MIGRATION_TARGETS: dict[str, dict[str, str]] = {
    "order_items": {"order_item_id": "double"},
    "order_payments": {"payment_sequential": "int", "payment_installments": "int"},
    "product_catalog": {
        "product_name_length": "int", "product_description_length": "int",
        "product_weight_g": "int", "product_length_cm": "int",
        "product_height_cm": "int", "product_width_cm": "int"},
}

# The project's rule for the types of all tables: what is measured is a double, what is counted an integer.
TYPE_POLICY = TypePolicy(
    measures=["price", "freight_value", "payment_value", "order_item_id", "product_weight_g",
              "product_length_cm", "product_height_cm", "product_width_cm"],
    counts=["payment_sequential", "payment_installments", "product_name_length", "product_description_length"],
    categories=["status_pedido", "payment_type", "product_category_name", "customer_city", "customer_state",
                "customer_zip_code_prefix"])

TYPE_BY_NAME: dict[str, T.DataType] = {
    "string": _S, "bigint": _L, "int": _I, "smallint": T.ShortType(), "double": _D,
    "timestamp_ntz": _TS, "date": T.DateType(), "boolean": T.BooleanType(),
}


def _migrated(name: str) -> T.StructType:
    targets = MIGRATION_TARGETS.get(name, {})
    fields = []
    for field in RAW_SCHEMAS[name].fields:
        dtype = TYPE_BY_NAME[targets[field.name]] if field.name in targets else field.dataType
        fields.append(T.StructField(field.name, dtype, True))
    return T.StructType(fields)


MIGRATED_SCHEMAS: dict[str, T.StructType] = {name: _migrated(name) for name in RAW_SCHEMAS}

TABLE_NAMES: tuple[str, ...] = tuple(RAW_SCHEMAS)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` below ``tables_dir`` (one Parquet dataset per table)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table with its declared schema (the raw one unless given)."""
    return spark.read.schema(schema or RAW_SCHEMAS[name]).parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class OrderTables:
    """The six input tables, as DataFrames."""

    orders: DataFrame
    customers: DataFrame
    items: DataFrame
    payments: DataFrame
    products: DataFrame
    reviews: DataFrame


_FIELDS = {"order_headers": "orders", "order_customers": "customers", "order_items": "items",
           "order_payments": "payments", "product_catalog": "products", "order_reviews": "reviews"}


def with_tables(t: OrderTables, tables: dict[str, DataFrame]) -> OrderTables:
    """``t`` with some tables, given by name, in place of its own."""
    return replace(t, **{_FIELDS[name]: df for name, df in tables.items()})


def read_tables(spark: SparkSession, tables_dir: str,
                schemas: dict[str, T.StructType] | None = None) -> OrderTables:
    """Read all six tables lazily; only the columns a job uses are scanned."""
    schemas = schemas or RAW_SCHEMAS

    def read(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name, schemas.get(name))

    return OrderTables(
        orders=read("order_headers"), customers=read("order_customers"), items=read("order_items"),
        payments=read("order_payments"), products=read("product_catalog"), reviews=read("order_reviews"))
