"""Copies of the order tables stored in buckets of ``order_id``, so that joins on it need no shuffle.

Every report joins headers, items and payments by order.  Stored this way once,
the rows of an order lie in the same bucket of each table, and the sales fact
reads them side by side; only the join to customers still moves rows.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from basketry.sources.tables import OrderTables, with_tables

BY_ORDER = {"order_headers": "orders", "order_items": "items", "order_payments": "payments"}


def write_by_order(t: OrderTables, root: str, buckets: int) -> str:
    """Write the tables of ``BY_ORDER`` to a new folder below ``root`` and return it.

    Choose ``buckets`` so that one holds 128 MB to 1 GB of items; each is one file.
    """
    folder = f"{root.rstrip('/')}/by_order_{buckets}_{uuid.uuid4().hex}"
    for name, field in BY_ORDER.items():
        rows: DataFrame = getattr(t, field)
        (rows.repartition(buckets, "order_id").write.bucketBy(buckets, "order_id").sortBy("order_id")
         .option("path", f"{folder}/{name}").saveAsTable(_table(folder, name)))
    return folder


def read_by_order(spark: SparkSession, folder: str, t: OrderTables) -> OrderTables:
    """``t`` with the bucketed copies in ``folder`` in place of its own tables.

    A session whose catalog doesn't know them yet, as after a restart, has them registered first.
    """
    buckets = int(re.search(r"by_order_(\d+)_\w+/?\Z", folder)[1])
    for name, field in BY_ORDER.items():
        if not spark.catalog.tableExists(_table(folder, name)):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in getattr(t, field).schema)
            spark.sql(f"CREATE TABLE {_table(folder, name)} ({columns}) USING parquet CLUSTERED BY (order_id) SORTED BY (order_id) "
                      f"INTO {buckets} BUCKETS LOCATION '{folder.rstrip('/')}/{name}'")
    return with_tables(t, {name: spark.table(_table(folder, name)) for name in BY_ORDER})


def _table(folder: str, name: str) -> str:
    return f"{name}_{folder.rstrip('/').rsplit('_', 1)[-1]}"
