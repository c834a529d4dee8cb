"""Repair of join keys that white space, letter case or truncation has damaged.

A damaged key finds its parent only if exactly one parent key fits it; a key
that fits several is left alone, never guessed.  Parent keys are indexed by the
forms that damage can give them: without outer white space, in lower case, and
cut to each shorter length.  Each form has one row in the index, with the number
of keys behind it, so looking keys up is an equi-join that never multiplies rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
CAUSES = ["whitespace", "case", "truncation"]  # in the order in which they are tried


@dataclass(frozen=True)
class Relation:
    """A child table's key and the parent key that it should equal."""

    name: str
    child: DataFrame
    child_key: str
    parent: DataFrame
    parent_key: str


def _tagged(relations: list[Relation], rows) -> DataFrame:
    return reduce(DataFrame.union, [rows(r).withColumn("relation", F.lit(r.name)) for r in relations])


def _with_forms(keys: DataFrame, key: str, least: int) -> DataFrame:
    """Adds the key trimmed and in lower case, and the beginning that every damaged form shares with its parent."""
    return (keys.withColumn("trimmed", F.btrim(key, F.lit(BLANKS))).withColumn("lowered", F.lower("trimmed"))
            .withColumn("near", F.substring("lowered", 1, least)))


def _form(cause: int, text: Column) -> Column:
    return F.struct(F.lit(cause).alias("cause"), text.alias("form"))


def key_repairs(relations: list[Relation], least_prefix: int = 16) -> DataFrame:
    """One row per relation and distinct child key without an equal parent key.

    Columns: relation, child_key, parent_key, cause, n_rows (child rows with
    that key).  ``cause`` is the first that makes any parent key fit:
    'whitespace' (equal without outer white space), 'case' (equal in lower case
    too), 'truncation' (then the child key has ``least_prefix`` characters or
    more and begins a longer parent key), else 'absent'.  ``parent_key`` is null
    unless exactly one key fits.  NULL keys have no row.
    """
    children = _tagged(relations, lambda r: r.child.where(F.col(r.child_key).isNotNull())
                       .groupBy(F.col(r.child_key).alias("child_key")).agg(F.count("*").alias("n_rows")))
    parents = _tagged(relations, lambda r: r.parent.where(F.col(r.parent_key).isNotNull())
                      .select(F.col(r.parent_key).alias("parent_key")).distinct())
    same = (children["relation"] == parents["relation"]) & (children["child_key"] == parents["parent_key"])
    unmatched = _with_forms(children.join(parents, same, "left_anti"), "child_key", least_prefix).checkpoint(eager=True)

    # Only parents that begin like some unmatched key are indexed.
    close = _with_forms(parents, "parent_key", least_prefix).join(
        unmatched.select("relation", "near").distinct(), ["relation", "near"], "left_semi")
    cuts = F.when(F.length("lowered") > least_prefix, F.transform(
        F.sequence(F.lit(least_prefix), F.length("lowered") - 1), lambda n: _form(2, F.substring(F.col("lowered"), F.lit(1), n))))
    whole = F.array(_form(0, F.col("trimmed")), _form(1, F.col("lowered")))
    index = (close.select("relation", "parent_key", F.inline(F.concat(whole, F.coalesce(cuts, F.array().cast("array<struct<cause:int,form:string>>")))))
             .groupBy("relation", "cause", "form").agg(F.count("*").alias("fitting"), F.min("parent_key").alias("parent_key")))

    long_enough = F.when(F.length("lowered") >= least_prefix, F.col("lowered"))
    asked = unmatched.select("relation", "child_key", "n_rows",
                             F.inline(F.array(_form(0, F.col("trimmed")), _form(1, F.col("lowered")), _form(2, long_enough))))
    first = F.min(F.when(F.col("fitting").isNotNull(), F.struct("cause", "fitting", "parent_key")))
    return (asked.join(index, ["relation", "cause", "form"], "left").groupBy("relation", "child_key", "n_rows").agg(first.alias("found"))
            .select("relation", "child_key", F.when(F.col("found.fitting") == 1, F.col("found.parent_key")).alias("parent_key"),
                    F.coalesce(F.get(F.array(*map(F.lit, CAUSES)), F.col("found.cause")), F.lit("absent")).alias("cause"), "n_rows"))


def with_repaired_key(relation: Relation, repairs: DataFrame) -> DataFrame:
    """Every row of the child table, with the parent's key wherever ``repairs`` found it."""
    found = (repairs.where((F.col("relation") == relation.name) & F.col("parent_key").isNotNull())
             .select(F.col("child_key").alias("_damaged"), F.col("parent_key").alias("_right")))
    key = relation.child_key
    return (relation.child.join(found, F.col(key) == F.col("_damaged"), "left")
            .withColumn(key, F.coalesce("_right", key)).select(*relation.child.columns))


def unrepaired_rows(relation: Relation, repairs: DataFrame) -> DataFrame:
    """Child rows whose key still has no parent, NULL keys included, with ``relation`` and ``cause``."""
    left = (repairs.where((F.col("relation") == relation.name) & F.col("parent_key").isNull())
            .select(F.col("child_key").alias("_key"), "cause"))
    key, columns = F.col(relation.child_key), relation.child.columns
    damaged = relation.child.join(left, key == F.col("_key")).select("cause", *columns)
    without = relation.child.where(key.isNull()).select(F.lit("null").alias("cause"), *columns)
    return damaged.union(without).select(F.lit(relation.name).alias("relation"), "*")
