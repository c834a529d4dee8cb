"""Intermediate tables in the cluster's shared folder.

A staged table cuts lineage: what follows reads files that every executor
reaches, so losing an executor repeats only unfinished tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from basketry.session import shared_dir

TEXT_BATCH = 4_000_000  # bytes of whole texts that a task hands to Python at once
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a fresh folder below the shared one; Hadoop deletes it when the application ends."""
    folder = f"{shared_dir(spark)}/basketry/llm/{name}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return folder


def staged(df: DataFrame, name: str, compression: str = "snappy", batch_bytes: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    ``batch_bytes`` limits the Arrow batches that Python functions in ``df``
    receive.  A task holds each batch several times, in Spark and in Python.
    """
    spark = df.sparkSession
    folder = new_folder(spark, name)
    before = spark.conf.get(_BATCH_BYTES, None)
    if batch_bytes:
        spark.conf.set(_BATCH_BYTES, str(batch_bytes))
    try:
        df.write.parquet(folder, compression=compression)
    finally:
        if batch_bytes and before is None:
            spark.conf.unset(_BATCH_BYTES)
        elif batch_bytes:
            spark.conf.set(_BATCH_BYTES, before)
    return spark.read.schema(df.schema).parquet(folder)
