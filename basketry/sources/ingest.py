"""Silver ingest: load raw landing files with declared schemas, keep valid rows, quarantine the rest.

Every row of every table gets the first rule it breaks as its rejection
reason (or none).  Exact repeats of an accepted row are rejected as
``linha_repetida``; repeats are found by grouping whole rows, a partial
aggregate that never gathers one value's rows in a single task.  Values are
never rewritten: a row is either kept as it arrived or rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.tables import RAW_SCHEMAS, read_table

# Identifiers are 32-character lower-case hexadecimal strings.
KEY_PATTERN = r"^[0-9a-f]{32}\z"
# Order statuses, payment types and state codes the cleaned layer accepts.
ORDER_STATUSES = ["delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved"]
PAYMENT_TYPES = ["credit_card", "boleto", "voucher", "debit_card", "not_defined"]
STATE_PATTERN = r"^[A-Z]{2}\z"
INT_MAX = 2 ** 31 - 1


def _key(c: str) -> Column:
    return F.col(c).isNotNull() & F.col(c).rlike(KEY_PATTERN)


def _nonneg_or_null(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) >= 0)


def rules(table: str) -> list[tuple[str, Column]]:
    """(reason, condition a valid row satisfies) for ``table``, tested in order."""
    return _rules()[table]


def _rules() -> dict[str, list[tuple[str, Column]]]:
    return {
        "order_headers": [
            ("chave_invalida", _key("order_id")),
            ("cliente_invalido", _key("customer_id")),
            ("status_invalido", F.col("status_pedido").isin(ORDER_STATUSES)),
            ("compra_sem_data", F.col("data_compra").isNotNull()),
            ("entrega_antes_da_compra", F.col("data_entrega_cliente").isNull()
             | (F.col("data_entrega_cliente") >= F.col("data_compra"))),
        ],
        "order_customers": [
            ("chave_invalida", _key("customer_id")),
            ("pessoa_invalida", _key("customer_unique_id")),
            ("uf_invalida", F.col("customer_state").isNotNull() & F.col("customer_state").rlike(STATE_PATTERN)),
        ],
        "order_items": [
            ("chave_invalida", _key("order_id")),
            ("produto_invalido", _key("product_id")),
            ("vendedor_invalido", _key("seller_id")),
            ("posicao_invalida", F.col("order_item_id").isNotNull() & (F.col("order_item_id") >= 1)),
            ("preco_invalido", F.col("price").isNotNull() & (F.col("price") >= 0)),
            ("frete_invalido", F.col("freight_value").isNotNull() & (F.col("freight_value") >= 0)),
        ],
        "order_payments": [
            ("chave_invalida", _key("order_id")),
            ("sequencia_invalida", F.col("payment_sequential").isNotNull() & (F.col("payment_sequential") >= 1)),
            ("tipo_invalido", F.col("payment_type").isin(PAYMENT_TYPES)),
            ("parcelas_invalidas", F.col("payment_installments").isNotNull() & (F.col("payment_installments") >= 1)),
            ("valor_invalido", F.col("payment_value").isNotNull() & (F.col("payment_value") >= 0)),
        ],
        "product_catalog": [
            ("chave_invalida", _key("product_id")),
            ("medida_invalida", reduce(lambda a, b: a & b, [_nonneg_or_null(c) for c in (
                "product_name_length", "product_description_length", "product_weight_g",
                "product_length_cm", "product_height_cm", "product_width_cm")])),
            ("peso_fora_da_faixa", F.col("product_weight_g").isNull() | (F.col("product_weight_g") <= INT_MAX)),
        ],
        "order_reviews": [
            ("chave_invalida", _key("review_id")),
            ("pedido_invalido", _key("order_id")),
            ("nota_invalida", F.col("review_score").isNull() | F.col("review_score").between(1, 5)),
        ],
    }

REPEATED = "linha_repetida"


def classify(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (accepted rows, rejected rows).

    Rows are grouped whole first.  A distinct row that breaks a rule is
    rejected once, with the first broken rule as ``motivo_rejeicao`` and its
    number of copies as ``n_linhas``; a valid row is accepted once and its
    extra copies are rejected as one ``linha_repetida`` record.  A row
    repeated any number of times stays one record, so no task ever has to
    produce a hot row's copies.
    """
    reason = F.lit(None).cast("string")
    for name, ok in reversed(rules(table)):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(reason)
    cols = df.columns
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_reason", reason).checkpoint(eager=True)
    accepted = copies.where(F.col("_reason").isNull()).select(*cols)
    broken = copies.where(F.col("_reason").isNotNull()).select(
        *cols, F.col("_reason").alias("motivo_rejeicao"), F.col("_copies").alias("n_linhas"))
    repeats = copies.where(F.col("_reason").isNull() & (F.col("_copies") > 1)).select(
        *cols, F.lit(REPEATED).alias("motivo_rejeicao"), (F.col("_copies") - 1).alias("n_linhas"))
    return accepted, broken.unionByName(repeats)


def silver_ingest(spark: SparkSession, landing_dir: str, write_table) -> DataFrame:
    """Load every table from ``landing_dir``; ``write_table(df, name)`` stores a result.

    Accepted rows are stored as ``<table>`` and rejected rows, with their
    reason and number of copies, as ``<table>_rejeitadas``.  Returns one row
    per (table, outcome) with the number of input rows, where outcome is
    ``aceita`` or the reason.
    """
    summaries = []
    for table in RAW_SCHEMAS:
        accepted, rejected = classify(read_table(spark, landing_dir, table), table)
        kept = write_table(accepted, table)
        dropped = write_table(rejected, f"{table}_rejeitadas")
        summaries.append(kept.agg(F.count(F.lit(1)).alias("n_rows"))
                         .select(F.lit(table).alias("table_name"), F.lit("aceita").alias("motivo"), "n_rows"))
        summaries.append(dropped.groupBy(F.col("motivo_rejeicao").alias("motivo"))
                         .agg(F.sum("n_linhas").alias("n_rows"))
                         .select(F.lit(table).alias("table_name"), "motivo", "n_rows"))
    return reduce(DataFrame.unionByName, summaries)
