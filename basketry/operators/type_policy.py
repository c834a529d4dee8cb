"""Column types by role: which type each column should have, and verified copies that have it.

A table is audited in one pass, before anything is written.  Its copy goes to
a new version, is read back whole, and becomes current only if its figures equal
the source's, a fingerprint of all rows included.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators.migration import fail_and_lossy, retyped, row_fingerprint
from basketry.operators.publish import commit, write_version

POLICY_REPORT = ("table_name string, column_name string, role string, type_before string, type_after string, n_fail long, "
                 "rows_before long, rows_after long, nulls_before long, nulls_after long, migrated boolean")


@dataclass(frozen=True)
class TypePolicy:
    """Columns by role; further columns ending in _id are identifiers, and the rest keep their type."""

    measures: Collection[str]
    counts: Collection[str]
    categories: Collection[str]

    def role(self, column: str) -> tuple[str, str | None]:
        """Role of a column and its target type, None to keep the one it has."""
        if column in self.measures:
            return "measure", "double"
        if column in self.counts:
            return "count", "int"
        if column.endswith("_id"):
            return "identifier", "string"
        return ("category", "string") if column in self.categories else ("other", None)


@dataclass
class Figures:
    """What a table and its copy must agree in; ``unfit`` counts values that the target type can't hold exactly."""

    rows: int
    nulls: list[int]
    sums: list[float | None]
    fingerprint: int | None
    unfit: list[int]

    def same(self, other: Figures, tolerance: float = 1e-9) -> bool:
        def near(a: float | None, b: float | None) -> bool:
            return a == b or (None not in (a, b) and (a != a and b != b or abs(a - b) <= tolerance * max(abs(a), abs(b))))

        return ((self.rows, self.nulls, self.fingerprint) == (other.rows, other.nulls, other.fingerprint)
                and all(map(near, self.sums, other.sums)))


@dataclass
class Audit:
    """A table with the target type of each column and its figures."""

    table: DataFrame
    targets: dict[str, str]
    figures: Figures
    changed: list[str] = field(init=False)

    def __post_init__(self) -> None:
        self.changed = [c for c, target in self.targets.items() if self.table.schema[c].dataType.simpleString() != target]


def _figures(df: DataFrame, targets: dict[str, str]) -> Figures:
    """One pass over the table; the fingerprint is that of the retyped rows."""
    aggregates = [F.count("*").alias("rows"), row_fingerprint([retyped(df, c, t, safely=True) for c, t in targets.items()]).alias("print")]
    for i, (column, target) in enumerate(targets.items()):
        kind, c = df.schema[column].dataType, F.col(column)
        number = c.cast("decimal(38,0)") if isinstance(kind, T.IntegralType) else c
        fail, lossy = fail_and_lossy(c, kind, target) if kind.simpleString() != target else (F.lit(False), F.lit(False))
        aggregates += [F.count_if(c.isNull()).alias(f"n{i}"), F.count_if(fail | lossy).alias(f"u{i}"),
                       (F.sum(number).cast("double") if isinstance(kind, T.NumericType) else F.lit(None).cast("double")).alias(f"s{i}")]
    row = df.agg(*aggregates).first()
    each = range(len(targets))
    return Figures(row["rows"], [row[f"n{i}"] for i in each], [row[f"s{i}"] for i in each], row["print"], [row[f"u{i}"] for i in each])


def audit(df: DataFrame, policy: TypePolicy) -> Audit:
    """Count, for every column, the values that its target type can't hold exactly."""
    targets = {f.name: policy.role(f.name)[1] or f.dataType.simpleString() for f in df.schema.fields}
    return Audit(df, targets, _figures(df, targets))


def write_copy(audited: Audit, root: str, name: str) -> tuple[DataFrame | None, Figures | None, bool]:
    """Write a retyped copy unless a value would not fit; returns the copy, its figures and whether they equal the source's.

    Only a copy that does is committed, so the last good one stays current.
    """
    if any(audited.figures.unfit):
        return None, None, False
    df, spark = audited.table, audited.table.sparkSession
    path = write_version(df.select(*(retyped(df, c, t).alias(c) for c, t in audited.targets.items())), root, name)
    copy = spark.read.parquet(path)
    figures = _figures(copy, audited.targets)
    good = audited.figures.same(figures)
    if good:
        commit(spark, root, {name: path}, figures.rows)
    return copy, figures, good


def report_rows(name: str, audited: Audit, policy: TypePolicy, copy: DataFrame | None, figures: Figures | None, good: bool) -> list[tuple]:
    """One row per column, as in ``POLICY_REPORT``."""
    before = audited.figures
    return [(name, c, policy.role(c)[0], audited.table.schema[c].dataType.simpleString(),
             copy.schema[c].dataType.simpleString() if copy is not None else None, before.unfit[i],
             before.rows, figures and figures.rows, before.nulls[i], figures and figures.nulls[i], good)
            for i, c in enumerate(audited.targets)]
