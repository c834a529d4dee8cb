"""Tables with current rows per key, kept in hash buckets so that a merge reads and rewrites only those it touches.

    <root>/rows/version=<n>/bucket=<b>/   a bucket as merge n left it
    <root>/_commits/version=<n>/          the buckets that merge n changed

A bucket's content is that of its last committed version.  Merge n starts from
what the merges before it left and overwrites only its own folders, so running
it again after a failure gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class KeyedTable:
    """A table below ``root`` with columns ``schema``; rows that agree in ``key`` share a bucket.

    ``buckets`` counts when the table is first written and is fixed from then on.
    """

    def __init__(self, spark: SparkSession, root: str, key: list[str], schema: T.StructType | str, buckets: int = 64) -> None:
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        self.schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
        try:
            self._log = spark.read.schema("bucket int, buckets int, changed_in long").parquet(f"{self.root}/_commits")
            first = self._log.select("buckets").first()
        except AnalysisException:  # nothing merged yet
            self._log, first = None, None
        self.buckets = first["buckets"] if first else buckets

    def bucket(self) -> Column:
        """The bucket of a row."""
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def next_version(self) -> int:
        """A number above all merges so far, for callers that don't number theirs."""
        last = self._log and self._log.agg(F.max("changed_in")).first()[0]
        return 0 if last is None else last + 1

    def read(self, buckets: list[int] | None = None, before: int | None = None) -> DataFrame:
        """Current rows, of all or some buckets; with ``before``, as that merge found them."""
        if self._log is None:
            return self.spark.createDataFrame([], self.schema)
        log = self._log if before is None else self._log.where(F.col("changed_in") < before)
        if buckets is not None:
            log = log.where(F.col("bucket").isin(buckets))
        versions = log.groupBy("bucket").agg(F.max("changed_in").alias("version")).collect()
        paths = [self._path(r["version"], r["bucket"]) for r in versions]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def _path(self, version: int, bucket: int) -> str:
        return f"{self.root}/rows/version={version:012d}/bucket={bucket}"

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame], DataFrame], version: int) -> tuple[DataFrame, list[int]]:
        """Merge number ``version``: put ``combine(old and changed rows)`` in place of the touched buckets' rows.

        ``combine`` keeps every key.  Returns the new rows of those buckets and their numbers.
        """
        changes = changes.select(*self.schema.names)
        touched = sorted(r["bucket"] for r in changes.select(self.bucket().alias("bucket")).distinct().collect())
        if not touched:
            return self.spark.createDataFrame([], self.schema), []
        merged = combine(self.read(touched, before=version).union(changes)).select(*self.schema.names, self.bucket().alias("bucket"))
        # Buckets are dealt out to tasks by size; a large one is split.
        (merged.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket")
         .parquet(f"{self.root}/rows/version={version:012d}"))
        record = self.spark.createDataFrame([(b, self.buckets, version) for b in touched], "bucket int, buckets int, changed_in long")
        record.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/_commits/version={version:012d}")
        self._log = self.spark.read.schema(record.schema).parquet(f"{self.root}/_commits")
        return self.spark.read.schema(self.schema).parquet(*(self._path(version, b) for b in touched)), touched
