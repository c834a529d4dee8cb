"""Exact and approximate percentiles over very large columns.

``exact_percentiles`` returns PostgreSQL-style ``percentile_cont`` values
(linear interpolation between the order statistics at ``floor`` and ``ceil``
of ``p * (n - 1)``) without ever holding the whole column, or all of its
distinct values, in one task:

1. count rows per distinct value (a partial aggregate, so a value repeated a
   billion times is one row after the map side);
2. while a range that holds a wanted rank has too many distinct values for one
   task, split it at approximate quantiles, count rows per part (a few hundred
   numbers reach the driver) and go on with the part that holds the rank;
3. rank only inside the ranges found, with a running sum partitioned by range.

The returned numbers are plain Python values that later steps embed in their
plans as literals, so a retried task sees exactly the same fences.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_VALUES_PER_RANGE = 200_000  # distinct values that one task sorts
_PARTS = 512  # of a range that is split


@dataclass(frozen=True)
class _Range:
    """Values of column ``m`` from ``low`` to below ``high``, with the ranks wanted in it.  NaN is the greatest value."""

    m: int
    low: float
    high: float
    start: int  # rank of its first row
    values: int
    ranks: tuple[int, ...]

    def holds(self) -> Column:
        v = F.col("v")
        return (F.col("m") == self.m) & (v >= self.low) & (v < self.high if math.isfinite(self.high) else v <= self.high)


def _value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per (column index ``m``, distinct non-NULL value ``v``) of all ``columns`` at once."""
    pairs = F.array(*[F.struct(F.lit(i).alias("m"), F.col(c).cast("double").alias("v"))
                      for i, c in enumerate(columns)])
    stacked = df.select(F.explode(pairs).alias("p")).select("p.m", "p.v").where(F.col("v").isNotNull())
    return stacked.groupBy("m", "v").agg(F.count(F.lit(1)).alias("n"))


def _split(counts: DataFrame, whole: _Range) -> list[_Range]:
    """The parts of a range that hold its wanted ranks."""
    inside = counts.where(whole.holds())
    n = min(_PARTS, max(3, math.ceil(whole.values / _VALUES_PER_RANGE)))  # three always leave a smaller part
    cuts = inside.agg(F.percentile_approx("v", [i / n for i in range(1, n)], 10_000).alias("c")).first()["c"]
    cuts = sorted({float(c) for c in cuts if math.isfinite(c)})
    parts = (Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="v", outputCol="part", handleInvalid="keep").transform(inside)
             .groupBy("part").agg(F.sum("n").alias("rows"), F.count("*").alias("values")).orderBy("part").collect())
    edges = [whole.low, *cuts, whole.high if math.isfinite(whole.high) else math.inf]
    found, start = [], whole.start
    for p in parts:
        ranks = tuple(r for r in whole.ranks if start <= r < start + p["rows"])
        if ranks:
            i = int(p["part"])
            low, high = (edges[i], edges[i + 1]) if i < len(edges) - 1 else (math.nan, math.nan)
            found.append(_Range(whole.m, low, high, start, p["values"], ranks))
        start += p["rows"]
    return found


def _pick(counts: DataFrame, ranges: list[_Range]) -> dict[tuple[int, int], float]:
    """Values at the wanted ranks of ranges that one task each can sort."""
    label = F.coalesce(*(F.when(r.holds(), i) for i, r in enumerate(ranges)))
    running = Window.partitionBy("r").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (counts.withColumn("r", label).where(F.col("r").isNotNull()).withColumn("upto", F.sum("n").over(running))
              .withColumn("from", F.col("upto") - F.col("n")))
    wanted = [(i, r.m, rank, rank - r.start) for i, r in enumerate(ranges) for rank in r.ranks]
    hit = reduce(lambda a, b: a | b, [(F.col("r") == i) & (F.col("from") <= at) & (F.col("upto") > at) for i, _, _, at in wanted])
    rows = ranked.where(hit).select("r", "from", "upto", "v").collect()
    return {(m, rank): row["v"] for i, m, rank, at in wanted for row in rows if row["r"] == i and row["from"] <= at < row["upto"]}


def _order_statistics(counts: DataFrame, stats: dict[int, tuple[int, int]],
                      ranks: dict[int, list[int]]) -> dict[tuple[int, int], float]:
    """Values at the wanted 0-based ranks of each column: {(column index, rank): value}."""
    ranges = [_Range(m, -math.inf, math.nan, 0, stats[m][1], tuple(r)) for m, r in ranks.items() if m in stats]
    while any(r.values > _VALUES_PER_RANGE for r in ranges):
        ranges = [part for r in ranges for part in (_split(counts, r) if r.values > _VALUES_PER_RANGE else [r])]
    return _pick(counts, ranges) if ranges else {}


def exact_percentiles_of(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, list[float | None]]:
    """Continuous, linearly interpolated percentiles of several columns in the same passes.

    Returns ``{column: [value per p]}``, None where a column has no value.
    Two small jobs when every column has few distinct values, more for
    columns with many.
    """
    found = _percentiles_of_counts(_value_counts(df, columns), probs)
    return {c: found.get(m, [None for _ in probs]) for m, c in enumerate(columns)}


def exact_percentiles_by(df: DataFrame, group: str, column: str, probs: list[float]) -> dict[int, list[float]]:
    """Percentiles of the non-NULL values of ``column`` within each ``group``, an integer column of few values.

    Groups without a value are absent.
    """
    pairs = df.select(F.col(group).alias("m"), F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    return _percentiles_of_counts(pairs.groupBy("m", "v").agg(F.count(F.lit(1)).alias("n")), probs)


def _percentiles_of_counts(counts: DataFrame, probs: list[float]) -> dict[int, list[float]]:
    counts = counts.persist()
    try:
        stats = {row["m"]: (row["total"], row["d"]) for row in
                 counts.groupBy("m").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("d")).collect()}
        positions = {m: [p * (stats[m][0] - 1) for p in probs] for m in stats}
        ranks = {m: sorted({math.floor(x) for x in pos} | {math.ceil(x) for x in pos})
                 for m, pos in positions.items()}
        values = _order_statistics(counts, stats, ranks) if stats else {}
    finally:
        counts.unpersist()

    def between(m: int, pos: float) -> float:
        low, high = values[(m, math.floor(pos))], values[(m, math.ceil(pos))]
        return low + (pos - math.floor(pos)) * (high - low)

    return {m: [between(m, pos) for pos in positions[m]] for m in stats}


def exact_percentiles(df: DataFrame, column: str, probs: list[float]) -> list[float | None]:
    """Continuous, linearly interpolated percentiles of the non-NULL values of one column."""
    return exact_percentiles_of(df, [column], probs)[column]


def order_statistics(df: DataFrame, column: str, ranks: list[int]) -> dict[int, float]:
    """Values at the given 0-based ranks of the non-NULL values of ``column``."""
    counts = _value_counts(df, [column]).persist()
    try:
        stats = {row["m"]: (row["total"], row["d"]) for row in
                 counts.groupBy("m").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("d")).collect()}
        if not stats:
            return {}
        found = _order_statistics(counts, stats, {0: ranks})
    finally:
        counts.unpersist()
    return {rank: v for (_, rank), v in found.items()}


def approx_percentiles(df: DataFrame, column: str, probs: list[float],
                       accuracy: int = 10_000) -> list[float | None]:
    """Approximate percentiles: each is an element whose rank is within n / accuracy of p * n.

    One partial aggregate of bounded size per task (Greenwald-Khanna sketches).
    """
    row = df.agg(F.percentile_approx(F.col(column).cast("double"), probs, accuracy).alias("q")).first()
    values = row["q"]
    if values is None:
        return [None for _ in probs]
    return [float(v) for v in values]
