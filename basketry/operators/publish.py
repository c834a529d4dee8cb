"""Versioned publishing of output tables.

A published table is a folder of immutable versions plus a commit log:

    <root>/<name>/v=<version>/   one complete Parquet copy per run
    <root>/_commits/              one small Parquet file per publish or withdrawal

A version becomes visible only after its data is fully written, by appending
its commit record.  A run that fails half way leaves an uncommitted folder
that readers never see, so the previous version stays readable; a rerun
writes a fresh version and replaces the table whole.  A withdrawn table has a
last record without a path: nobody finds it until it is published again.  No
file is ever rewritten in place, which keeps this safe on object stores.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("version", T.StringType(), False),
    T.StructField("path", T.StringType(), True),
    T.StructField("row_count", T.LongType(), True),
    T.StructField("origin", T.StringType(), True),
])


def _new_version() -> str:
    return f"{time.time_ns() // 1000:017d}-{uuid.uuid4().hex[:12]}"


def write_version(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as a new version of table ``name`` that nobody sees yet; returns its path."""
    path = f"{root.rstrip('/')}/{name}/v={_new_version()}"
    df.write.mode("errorifexists").parquet(path, compression="zstd")  # ids in hexadecimal take half as much as with snappy
    return path


def commit(spark: SparkSession, root: str, paths: dict[str, str | None], row_count: int | None = None,
           origin: str | None = None) -> None:
    """Make written versions the current ones of their tables, all at once; a path of None withdraws the table."""
    version = _new_version()
    records = spark.createDataFrame([(name, version, path, row_count, origin) for name, path in paths.items()], _COMMIT_SCHEMA)
    records.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_commits")


def publish(df: DataFrame, root: str, name: str, row_count: int | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` and commit it; returns its path.

    ``row_count``, when the caller knows it, is kept in the commit record.
    """
    path = write_version(df, root, name)
    commit(df.sparkSession, root, {name: path}, row_count)
    return path


def publish_once(df: DataFrame, root: str, name: str, origin: str) -> str:
    """``publish`` unless the work named ``origin`` (a stream's batch, say) has already published the table."""
    spark = df.sparkSession
    done = _commits(spark, root)
    if done is not None and (found := done.where((F.col("table_name") == name) & (F.col("origin") == origin)).first()):
        return found["path"]
    path = write_version(df, root, name)
    commit(spark, root, {name: path}, origin=origin)
    return path


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    """The commit log, or None before the first commit."""
    try:
        return spark.read.schema(_COMMIT_SCHEMA).parquet(f"{root.rstrip('/')}/_commits")
    except AnalysisException:
        return None


def published_paths(spark: SparkSession, root: str, names: list[str]) -> dict[str, str]:
    """Paths of the current versions of ``names`` (one read of the commit log); withdrawn tables have none."""
    commits = _commits(spark, root)
    if commits is None:
        return {}
    latest = (commits.where(F.col("table_name").isin(names)).groupBy("table_name")
              .agg(F.max(F.struct("version", "path")).alias("v")).select("table_name", "v.path"))
    return {row["table_name"]: row["path"] for row in latest.collect() if row["path"] is not None}


def published_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the latest committed version of ``name``, or None."""
    return published_paths(spark, root, [name]).get(name)


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The latest committed version of table ``name``."""
    path = published_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no published version of {name} under {root}")
    return spark.read.parquet(path)


def publish_and_read(df: DataFrame, root: str, name: str) -> DataFrame:
    """Publish ``df`` and return the committed copy (lineage cut at the write)."""
    return df.sparkSession.read.parquet(publish(df, root, name))


def register_views(spark: SparkSession, root: str, names: list[str]) -> list[str]:
    """Register the latest committed version of each table as a temporary view of the same name.

    Views are bound to a version's files, so re-register them after every
    publish (a view never silently keeps reading an older copy's types).
    Returns the names registered; tables never published are skipped.
    """
    paths = published_paths(spark, root, names)
    for name, path in paths.items():
        spark.read.parquet(path).createOrReplaceTempView(name)
    return [name for name in names if name in paths]


def withdraw(spark: SparkSession, root: str, names: list[str]) -> dict[str, str]:
    """Take published tables and their views back; returns the paths of those that were published.

    The files stay, so ``commit`` with these paths undoes it.
    """
    paths = published_paths(spark, root, names)
    if paths:
        commit(spark, root, dict.fromkeys(paths))
    for name in names:
        spark.catalog.dropTempView(name)
    return paths
