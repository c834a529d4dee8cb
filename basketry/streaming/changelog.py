"""Tables kept as a log of per-batch changes plus a latest-row-per-key view.

Each micro-batch writes only the rows it changed, into its own folder
``batch_id=<n>`` (overwritten if the batch is replayed).  Readers take, per
key, the row from the highest batch.  Writing costs only the changed rows and
reading is one partial aggregate over the log.  This suits tables with few
keys, such as one row per day; larger ones are kept in buckets
(``basketry.operators.keyed_table``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_path(root: str, batch_id: int) -> str:
    """Folder of the changes written by micro-batch ``batch_id``."""
    return f"{root.rstrip('/')}/batch_id={int(batch_id):012d}"


def write_changes(df: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Write the changed rows of micro-batch ``batch_id`` (replaces an earlier attempt); returns them."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))
    return df.sparkSession.read.parquet(batch_path(root, batch_id))


def read_latest(spark: SparkSession, root: str, key: list[str], columns: list[str] | None = None,
                restrict: DataFrame | None = None) -> DataFrame | None:
    """Latest row per key over all batches, or None if nothing was written yet.

    ``restrict`` (a small frame whose columns also exist in the log) keeps
    only matching log rows before the de-duplication, so only those keys
    are shuffled; a key's rows must all match or all not match.
    """
    try:
        log = spark.read.parquet(root)
    except AnalysisException:
        return None
    if restrict is not None:
        cond = None
        for c in restrict.columns:
            eq = log[c].eqNullSafe(restrict[c])
            cond = eq if cond is None else cond & eq
        log = log.join(F.broadcast(restrict), cond, "left_semi")
    columns = columns or [c for c in log.columns if c != "batch_id"]
    values = [c for c in columns if c not in key]
    latest = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in values])).alias("_v")
    return log.groupBy(*key).agg(latest).select(*key, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*columns)
