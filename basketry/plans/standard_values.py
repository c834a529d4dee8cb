"""One spelling per category, status, place and postcode in the cleaned tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.plans.checks import by_name
from basketry.sources.tables import OrderTables

# Text columns that reports group or filter by.
COLUMNS = {"order_headers": ["status_pedido"], "order_payments": ["payment_type"], "product_catalog": ["product_category_name"],
           "order_customers": ["customer_city", "customer_state", "customer_zip_code_prefix"]}


def plain_value(column: str) -> Column:
    """The value of ``column`` with single spaces and in one case; NULL if nothing is left."""
    spaced = F.trim(F.regexp_replace(column, r"[ \t\n\x0B\f\r]+", " "))
    value = F.upper(spaced) if column == "customer_state" else F.lower(spaced)
    if column == "customer_zip_code_prefix":  # read as a number once, it lost its leading zero
        value = F.when(value.rlike(r"\A[0-9]{4}\z"), F.concat(F.lit("0"), value)).otherwise(value)
    return F.when(value != "", value)


def _main_spelling(values: DataFrame) -> DataFrame:
    """Cities that differ in accents alone take the spelling of most rows, or the smallest of equally frequent ones."""
    unaccented = values.withColumn("plain", F.translate("valor_padrao", "áàâãéêíóôõúüç", "aaaaeeiooouuc"))
    spellings = unaccented.groupBy("plain", "valor_padrao").agg(F.sum("n_rows").alias("n"))
    main = spellings.groupBy("plain").agg(F.min(F.struct(-F.col("n"), "valor_padrao"))["valor_padrao"].alias("main"))
    return unaccented.join(main, "plain", "left").select("valor_original", F.col("main").alias("valor_padrao"), "n_rows")


def find_changes(t: OrderTables) -> DataFrame:
    """Each stored value that isn't in its standard spelling, with that spelling and the rows that hold it."""
    tables, found = by_name(t), []
    for table, columns in COLUMNS.items():
        for column in columns:
            values = (tables[table].where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n_rows"))
                      .select(F.col(column).alias("valor_original"), plain_value(column).alias("valor_padrao"), "n_rows"))
            if column == "customer_city":
                values = _main_spelling(values)
            found.append(values.where(~F.equal_null("valor_original", "valor_padrao"))
                         .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"))
    return reduce(DataFrame.unionAll, found)


def standardised(t: OrderTables, changes: DataFrame) -> dict[str, DataFrame]:
    """The tables of ``COLUMNS`` with every row and their values in the standard spelling.

    Only cities need ``changes``: their spelling depends on all rows.
    """
    tables, copies = by_name(t), {}
    for table, columns in COLUMNS.items():
        own, copy = tables[table].columns, tables[table]
        if "customer_city" in columns:
            cities = (changes.where(F.col("column_name") == "customer_city")
                      .select(F.col("valor_original").alias("customer_city"), F.struct("valor_padrao").alias("_city")))
            copy = copy.join(cities, "customer_city", "left").withColumn(
                "customer_city", F.when(F.col("_city").isNotNull(), F.col("_city.valor_padrao")).otherwise(F.col("customer_city")))
        copies[table] = copy.withColumns({c: plain_value(c) for c in columns if c != "customer_city"}).select(own)
    return copies
