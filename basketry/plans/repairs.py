"""Damaged join keys of the order tables: repaired copies, and what stays unmatched."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from basketry.operators.key_repair import Relation, key_repairs, unrepaired_rows, with_repaired_key
from basketry.plans.checks import CHILD_PARENT, by_name
from basketry.sources.tables import OrderTables, with_tables


def relations(t: OrderTables) -> list[Relation]:
    """Every child key of the order tables with the parent key it should equal."""
    tables = by_name(t)
    return [Relation(f"{ct}.{ck}->{pt}.{pk}", tables[ct], ck, tables[pt], pk) for ct, ck, pt, pk in CHILD_PARENT]


def find_repairs(t: OrderTables) -> DataFrame:
    """Each unmatched key with its cause and, where it is certain, the right key."""
    return key_repairs(relations(t))


def repaired_tables(t: OrderTables, repairs: DataFrame) -> tuple[OrderTables, list[str]]:
    """The tables with their keys repaired, and the names of those that have such keys."""
    fixed: dict[str, DataFrame] = {}
    for relation in relations(t):
        name = relation.name.split(".")[0]
        fixed[name] = with_repaired_key(replace(relation, child=fixed.get(name, relation.child)), repairs)
    return with_tables(t, fixed), list(fixed)


def quarantine(t: OrderTables, repairs: DataFrame) -> DataFrame:
    """Rows without a parent: relation, cause, and the row in the columns of its own table (the others are NULL)."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [unrepaired_rows(r, repairs) for r in relations(t)])
