"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(column: str, parts: int) -> Column:
    """CRC-32 of a value's text modulo ``parts``: a fixed fold for every row."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def per_class(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each label value, or all if there are fewer; chosen by a hash of ``key``.

    The choice is a filter, so no class, however frequent, meets in one task.
    ``weight`` says how many rows each chosen one stands for.
    """
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count("*").alias("n")).collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label).eqNullSafe(F.lit(value)), F.lit(min(1.0, most / n))).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(2**30)) < share * 2**30).withColumn("weight", F.try_divide(F.lit(1.0), share))
