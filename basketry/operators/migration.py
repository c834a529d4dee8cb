"""Column-type migration: audit, snapshot, retype, write a copy, read it back and compare.

A table is never altered in place.  The retyped copy goes to a new version, is
read back, and its before/after snapshots and a fingerprint of all rows are
compared; only a copy whose audit found no value that cannot be represented is
written, and only one that equals the source becomes current.  A run that
stops half way, or whose copy differs, leaves the last good copy in place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators.publish import commit, write_version

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
DOUBLE_EXACT = 2 ** 53  # integers of larger magnitude may have no exact double


def _stack(df: DataFrame, rows: list[F.Column]) -> DataFrame:
    return df.select(F.inline(F.array(*rows)))


def cast_audit(df: DataFrame, targets: dict[str, str], table_name: str = "") -> DataFrame:
    """Per target column: current and target type, rows, NULLs, failing and lossy values.

    A value fails when it lies outside the target's range; it is lossy when it
    fits but would change (an integer beyond 2**53 cast to double, a
    fractional double cast to an integer).  One aggregate pass over the table.
    """
    aggs, rows = [], []
    for i, (col, target) in enumerate(targets.items()):
        c = F.col(col)
        current = df.schema[col].dataType
        fail, lossy = fail_and_lossy(c, current, target)
        aggs += [F.count_if(c.isNull()).alias(f"n{i}"), F.count_if(fail).alias(f"f{i}"),
                 F.count_if(lossy).alias(f"l{i}")]
        rows.append(F.struct(F.lit(table_name).alias("table_name"), F.lit(col).alias("column_name"),
                             F.lit(current.simpleString()).alias("current_type"),
                             F.lit(target).alias("target_type"),
                             F.col("_rows").alias("n_rows"), F.col(f"n{i}").alias("n_null"),
                             F.col(f"f{i}").alias("n_fail"), F.col(f"l{i}").alias("n_lossy")))
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    return _stack(counts, rows)


def fail_and_lossy(c: F.Column, current: T.DataType, target: str) -> tuple[F.Column, F.Column]:
    """Whether a value lies outside the target type, and whether it would change in it."""
    integral = isinstance(current, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    if target == "int":
        if integral:
            fail = (c < INT_MIN) | (c > INT_MAX)
            lossy = F.lit(False)
        else:
            rounded = F.rint(c)
            fail = c.isNotNull() & (F.isnan(c) | (rounded < INT_MIN) | (rounded > INT_MAX))
            lossy = c.isNotNull() & ~fail & (rounded != c)
    elif target in ("bigint", "long"):
        if integral:
            fail, lossy = F.lit(False), F.lit(False)
        else:
            rounded = F.rint(c)
            fail = c.isNotNull() & (F.isnan(c) | (rounded < -(2.0 ** 63)) | (rounded >= 2.0 ** 63))
            lossy = c.isNotNull() & ~fail & (rounded != c)
    elif target == "double":
        fail = F.lit(False)
        if integral:
            big = F.abs(c.cast("decimal(20,0)")) > F.lit(DOUBLE_EXACT)
            lossy = big & (c.cast("double").cast("decimal(20,0)") != c.cast("decimal(20,0)"))
        else:
            lossy = F.lit(False)
    else:
        converted = F.try_cast(c, target) if hasattr(F, "try_cast") else c.try_cast(target)
        fail = c.isNotNull() & converted.isNull()
        lossy = F.lit(False)
    return fail & c.isNotNull(), lossy & c.isNotNull()


def retyped(df: DataFrame, column: str, target: str, safely: bool = False) -> F.Column:
    """A column in its target type; fractions round to the nearest integer first.

    Overflow raises (ANSI casts) instead of wrapping, so an unaudited value can
    never be silently corrupted; ``safely`` gives NULL instead.
    """
    c = F.col(column)
    if target in ("int", "bigint", "long", "smallint") and isinstance(df.schema[column].dataType, T.FractionalType):
        c = F.rint(c)
    return c.try_cast(target) if safely else c.cast(target)


def retype_columns(df: DataFrame, targets: dict[str, str]) -> DataFrame:
    """Cast columns to their target types."""
    return df.withColumns({column: retyped(df, column, target) for column, target in targets.items()})


def row_fingerprint(columns: list[F.Column]) -> F.Column:
    """Aggregate over whole rows that doesn't depend on their order: the sum of a hash of each.

    Unlike sums and counts of columns, it changes when two rows swap a value.
    """
    return F.sum(F.xxhash64(*(x for c in columns for x in (c, c.isNull()))).cast("decimal(38,0)"))


def column_snapshot(df: DataFrame, columns: list[str], table_name: str = "") -> DataFrame:
    """Per column: row count, sum and mean of non-NULL values, NULL count.

    Integer columns are summed exactly (as decimals) before being reported as
    doubles; one aggregate pass over the table.
    """
    aggs, rows = [], []
    for i, col in enumerate(columns):
        dtype = df.schema[col].dataType
        c = F.col(col)
        if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            total = F.sum(c.cast("decimal(38,0)"))
            mean = F.try_divide(total.cast("double"), F.count(c))
        else:
            total = F.sum(c.cast("double"))
            mean = F.avg(c.cast("double"))
        aggs += [total.cast("double").alias(f"s{i}"), mean.cast("double").alias(f"m{i}"),
                 F.count_if(c.isNull()).alias(f"n{i}")]
        rows.append(F.struct(F.lit(table_name).alias("table_name"), F.lit(col).alias("column_name"),
                             F.col("_rows").alias("row_count"), F.col(f"s{i}").alias("sum_value"),
                             F.col(f"m{i}").alias("mean_value"), F.col(f"n{i}").alias("null_count")))
    return _stack(df.agg(F.count(F.lit(1)).alias("_rows"), *aggs), rows)


def _close(a: F.Column, b: F.Column, rel: float) -> F.Column:
    both_null = a.isNull() & b.isNull()
    near = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b), F.lit(1e-300))
    return both_null | (a.isNotNull() & b.isNotNull() & ((a == b) | near))


def snapshot_diff(before: DataFrame, after: DataFrame | None, rel_tolerance: float = 1e-9) -> DataFrame:
    """Before/after snapshots side by side with a pass flag per column.

    A column passes when rows and NULLs are equal and sum and mean agree
    within ``rel_tolerance`` (relative).  With no ``after`` (nothing was
    written) every after-value is NULL and nothing passes.
    """
    b = before.select("column_name", F.col("row_count").alias("rows_before"),
                      F.col("null_count").alias("nulls_before"), F.col("sum_value").alias("sum_before"),
                      F.col("mean_value").alias("mean_before"))
    if after is None:
        joined = b.select("*", *[F.lit(None).cast(t).alias(n) for n, t in
                                 [("rows_after", "bigint"), ("nulls_after", "bigint"),
                                  ("sum_after", "double"), ("mean_after", "double")]])
    else:
        a = after.select("column_name", F.col("row_count").alias("rows_after"),
                         F.col("null_count").alias("nulls_after"), F.col("sum_value").alias("sum_after"),
                         F.col("mean_value").alias("mean_after"))
        joined = b.join(a, "column_name", "left")
    passed = (F.coalesce(F.col("rows_before") == F.col("rows_after"), F.lit(False))
              & F.coalesce(F.col("nulls_before") == F.col("nulls_after"), F.lit(False))
              & F.col("rows_after").isNotNull()
              & _close(F.col("sum_before"), F.col("sum_after"), rel_tolerance)
              & _close(F.col("mean_before"), F.col("mean_after"), rel_tolerance))
    return joined.withColumn("passed", passed)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether both hold the same rows, as often, in any order (by fingerprint)."""
    one, other = (df.agg(F.count("*"), row_fingerprint([F.col(c) for c in a.columns])).first() for df in (a, b))
    return one == other


def migrate_table(spark: SparkSession, df: DataFrame, root: str, targets: dict[str, str],
                  snapshot_columns: list[str], table_name: str, rel_tolerance: float = 1e-9) -> DataFrame:
    """Audit, snapshot, write a retyped copy below ``root``, read it back, compare and publish it.

    Returns one row per snapshot column: types before and after, the
    before/after figures, ``passed`` per column and ``migrated`` (copy written,
    every column passed and all rows equal).  Nothing is written when the audit
    finds a failing value; the source is never changed.
    """
    audit = cast_audit(df, targets, table_name)
    failing = audit.agg(F.sum("n_fail").alias("f")).first()["f"] or 0
    before = column_snapshot(df, snapshot_columns, table_name)
    before_rows = spark.createDataFrame(before.collect(), before.schema)
    type_before = {c: df.schema[c].dataType.simpleString() for c in snapshot_columns}
    path, equal = None, False
    if failing:
        after_rows, type_after = None, {c: None for c in snapshot_columns}
    else:
        wanted = retype_columns(df, targets)
        path = write_version(wanted, root, table_name)
        copy = spark.read.parquet(path)
        equal = same_rows(wanted, copy)
        after = column_snapshot(copy, snapshot_columns, table_name)
        after_rows = spark.createDataFrame(after.collect(), after.schema)
        type_after = {c: copy.schema[c].dataType.simpleString() for c in snapshot_columns}
    diff = snapshot_diff(before_rows, after_rows, rel_tolerance)
    types = spark.createDataFrame([(c, type_before[c], type_after[c]) for c in snapshot_columns],
                                  "column_name string, type_before string, type_after string")
    report = types.join(diff, "column_name")
    all_passed = report.agg(F.min(F.col("passed").cast("int")).alias("p")).first()["p"]
    migrated = bool(equal and all_passed == 1)
    if migrated:
        commit(spark, root, {table_name: path})
    order = {c: i for i, c in enumerate(snapshot_columns)}
    ordering = reduce(lambda acc, kv: acc.when(F.col("column_name") == kv[0], kv[1]),
                      list(order.items())[1:], F.when(F.col("column_name") == snapshot_columns[0], 0))
    return (report.withColumn("migrated", F.lit(migrated))
            .select("column_name", "type_before", "type_after", "rows_before", "rows_after",
                    "nulls_before", "nulls_after", "sum_before", "sum_after", "mean_before", "mean_after",
                    "passed", "migrated")
            .orderBy(ordering))
