"""Data-quality checks that work on any tables: join coverage, orphans, key damage, duplicates.

Every check first reduces each side to one row per key (a partial
aggregate), so later joins are between distinct keys and a key carried by a
third of all rows costs no more than any other.  Keys compare exactly: case
and spaces matter and NULL matches nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CAUSES = ["null", "whitespace", "case", "truncation", "absent"]


def _key_counts(df: DataFrame, key: str, alias: str) -> DataFrame:
    return df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias(alias))


def join_coverage(left: DataFrame, right: DataFrame, left_key: str, right_key: str | None = None) -> DataFrame:
    """One row: rows of both sides, rows of their inner join and unmatched rows per side.

    The join size is the sum over keys of left rows times right rows,
    computed from per-key counts without materialising the join.
    """
    right_key = right_key or left_key
    lc = _key_counts(left, left_key, "nl")
    rc = _key_counts(right, right_key, "nr")
    both = lc.join(rc, lc["k"] == rc["k"], "full")
    row = both.agg(
        F.coalesce(F.sum("nl"), F.lit(0)).alias("left_rows"),
        F.coalesce(F.sum("nr"), F.lit(0)).alias("right_rows"),
        F.coalesce(F.sum(F.col("nl") * F.col("nr")), F.lit(0)).alias("joined_rows"),
        F.coalesce(F.sum(F.when(F.col("nr").isNull(), F.col("nl"))), F.lit(0)).alias("left_unmatched"),
        F.coalesce(F.sum(F.when(F.col("nl").isNull(), F.col("nr"))), F.lit(0)).alias("right_unmatched"))
    return row.withColumn("all_equal", (F.col("left_rows") == F.col("right_rows"))
                          & (F.col("right_rows") == F.col("joined_rows")))


def orphan_count(parent: DataFrame, child: DataFrame, on: str, child_on: str | None = None) -> DataFrame:
    """One row: parent rows with no matching child key (``n_orphans``)."""
    keys = child.select(F.col(child_on or on).alias(on)).where(F.col(on).isNotNull()).distinct()
    return parent.join(keys, on, "left_anti").agg(F.count(F.lit(1)).alias("n_orphans"))


def has_match(df: DataFrame, key: str, other: DataFrame, other_key: str, flag: str) -> DataFrame:
    """``df`` with a boolean column ``flag``: does ``other`` hold a row with an equal key?"""
    keys = (other.select(F.col(other_key).alias("_mk")).where(F.col("_mk").isNotNull()).distinct()
            .withColumn(flag, F.lit(True)))
    return (df.join(keys, df[key] == keys["_mk"], "left").drop("_mk")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def join_loss_attribution(parent: DataFrame, children: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Explain the parent rows lost by inner-joining several children.

    ``children`` maps a name to (child DataFrame, parent key, child key).
    Returns one row: ``total``, one ``missing_<name>`` count per child, the
    ``overlap`` (rows missing two or more children), ``lost`` (missing at
    least one) and ``kept``.  Each child is reduced to its distinct keys
    before the left join, so no parent row is multiplied.
    """
    flagged = parent
    flags = []
    for name, (child, parent_key, child_key) in children.items():
        flag = f"_has_{name}"
        flagged = has_match(flagged, parent_key, child, child_key, flag)
        flags.append((name, flag))
    missing = reduce(lambda a, b: a + b, [(~F.col(f)).cast("int") for _, f in flags])
    row = flagged.agg(F.count(F.lit(1)).alias("total"),
                      *[F.count_if(~F.col(f)).alias(f"missing_{n}") for n, f in flags],
                      F.count_if(missing >= 2).alias("overlap"),
                      F.count_if(missing >= 1).alias("lost"))
    return row.withColumn("kept", F.col("total") - F.col("lost"))


def _normalise(c):
    """Key with leading and trailing white space removed."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def key_mismatch_diagnosis(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose key finds no exact parent key, counted by the first cause that explains them.

    Causes, in order: ``null``; ``whitespace`` (equal once both sides are
    trimmed); ``case`` (equal once also lower-cased); ``truncation`` (the
    trimmed, lower-cased key is a shorter prefix of such a parent key);
    ``absent``.  Returns one row per cause with ``n_rows`` and ``n_keys``
    (distinct child keys, NULL counted as one), zeros included.
    """
    both = key_mismatch_by_relation([("r", child, child_key, parent, parent_key)])
    return both.drop("relation")


def key_mismatch_by_relation(relations: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """``key_mismatch_diagnosis`` for several (name, child, child key, parent, parent key) at once.

    All relations flow through the same joins, tagged by name, so the work
    is a fixed number of shuffles however many relations are checked.
    Prefix matching is an equi-join: normalised parent keys are cut to each
    length at which some unmatched child key of that relation occurs, so the
    parent side grows only by the (small) number of such lengths.
    """
    spark = relations[0][1].sparkSession
    children = reduce(DataFrame.unionByName, [
        child.groupBy(F.col(ck).alias("ck")).agg(F.count(F.lit(1)).alias("n")).withColumn("rel", F.lit(name))
        for name, child, ck, _, _ in relations])
    parents = reduce(DataFrame.unionByName, [
        parent.select(F.col(pk).alias("pk")).where(F.col("pk").isNotNull()).withColumn("rel", F.lit(name))
        for name, _, _, parent, pk in relations])
    parents = parents.withColumn("pt", _normalise(F.col("pk"))).withColumn("pl", F.lower(F.col("pt")))
    unmatched = (children.join(parents, (children["rel"] == parents["rel"]) & (children["ck"] == parents["pk"]),
                               "left_anti")
                 .withColumn("t", _normalise(F.col("ck"))).withColumn("l", F.lower(F.col("t"))).checkpoint(eager=True))
    near = (unmatched.join(parents.select("rel", F.col("pl").alias("l"), "pt"), ["rel", "l"], "left")
            .groupBy("rel", "ck", "n", "t", "l")
            .agg(F.max(F.col("pt") == F.col("t")).alias("_ws"), F.max(F.col("pt").isNotNull()).alias("_case")))
    lengths = (unmatched.where(F.col("ck").isNotNull()).select("rel", F.length("l").alias("len"))
               .distinct().collect())
    if lengths:
        by_rel: dict[str, list[int]] = {}
        for row in lengths:
            by_rel.setdefault(row["rel"], []).append(int(row["len"]))
        cuts = F.coalesce(*[F.when(F.col("rel") == name, F.array(*[F.lit(n) for n in sorted(ls)]))
                            for name, ls in by_rel.items()], F.array().cast("array<int>"))
        prefixes = (parents.select("rel", "pl", F.explode(cuts).alias("len"))
                    .where(F.length("pl") > F.col("len"))
                    .select("rel", F.substring("pl", 1, F.col("len")).alias("l"), "len")
                    .distinct().withColumn("_trunc", F.lit(True)))
        flagged = near.withColumn("len", F.length("l")).join(prefixes, ["rel", "l", "len"], "left")
    else:
        flagged = near.withColumn("_trunc", F.lit(None).cast("boolean"))
    cause = (F.when(F.col("ck").isNull(), "null").when(F.col("_ws"), "whitespace")
             .when(F.col("_case"), "case").when(F.col("_trunc"), "truncation").otherwise("absent"))
    counted = (flagged.groupBy("rel", cause.alias("cause"))
               .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_keys")))
    grid = spark.createDataFrame([(name, c, i, j) for i, (name, *_rest) in enumerate(relations)
                                  for j, c in enumerate(CAUSES)], "rel string, cause string, _i int, _j int")
    return (grid.join(counted, ["rel", "cause"], "left")
            .select(F.col("rel").alias("relation"), "cause",
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    F.coalesce("n_keys", F.lit(0)).cast("long").alias("n_keys"), "_i", "_j")
            .orderBy("_i", "_j").drop("_i", "_j"))


def duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """One row: rows, distinct rows, rows with a NULL key part, distinct, repeated and conflicting keys.

    Whole rows are grouped first (NULLs equal each other), then the distinct
    rows are grouped by key, so no key's rows are ever gathered in one task.
    """
    null_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    per_key = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
               .groupBy(*key).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_variants")))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum("_variants"), F.lit(0)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(null_key, F.col("_rows"))), F.lit(0)).alias("null_key_rows"),
        F.count_if(~null_key).alias("distinct_keys"),
        F.count_if(~null_key & (F.col("_rows") >= 2)).alias("repeated_keys"),
        F.count_if(~null_key & (F.col("_variants") >= 2)).alias("conflicting_keys"))


# Spark type names reported by the audits.
def type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()
