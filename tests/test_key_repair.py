"""Damaged join keys: each cause, keys that fit several parents, and the copies made from the repairs."""

from collections import Counter

import pytest
from builders import customer, item, order, payment, table

from basketry import jobs
from basketry.operators.key_repair import Relation, key_repairs
from basketry.operators.publish import read_published
from basketry.plans import repairs
from basketry.sources.tables import OrderTables

# Keys made up for the test, some of them damaged.
PARENTS = ["abcdef0123456789aaaa", "abcdef0123456789aabb", "ABCDEF01", " spaced ", "Twice", "tWICE", "twin ", " twin", "é" * 20, "k1", "k1", None]
FOUND = {
    "k1 ": ("k1", "whitespace"), "\tk1\v\f\r\n": ("k1", "whitespace"), "spaced": (" spaced ", "whitespace"),
    "twin": (None, "whitespace"),                      # two keys fit
    "K1": ("k1", "case"), "abcdef01 ": ("ABCDEF01", "case"), "twice": (None, "case"),
    "abcdef0123456789aab": ("abcdef0123456789aabb", "truncation"), " ABCDEF0123456789AAA": ("abcdef0123456789aaaa", "truncation"),
    "abcdef0123456789": (None, "truncation"), "É" * 16: ("é" * 20, "truncation"),
    "abcdef012345678": (None, "absent"),               # too short to tell
    "abcdef0123456789aaaaa": (None, "absent"), "": (None, "absent"), " k1": (None, "absent")}


def test_each_cause_and_no_guessing(spark):
    keys = [*FOUND, "k1 ", "k1", "Twice", None]
    relation = Relation("r", spark.createDataFrame([(k, 1) for k in keys], "k string, n int"), "k",
                        spark.createDataFrame([(k,) for k in PARENTS], "p string"), "p")
    rows = key_repairs([relation]).collect()
    assert {r.child_key: (r.parent_key, r.cause) for r in rows} == FOUND
    assert {r.child_key: r.n_rows for r in rows} == {k: 1 + (k == "k1 ") for k in FOUND}
    assert {r.relation for r in rows} == {"r"} and len(rows) == len(FOUND)


def test_copies_keep_every_row_and_the_rest_is_quarantined(spark):
    orders = [order("o1", "c1 "), order("o2"), order("o3", "nobody")]
    items = [item("O1", 1, 5), item("O1", 1, 5), item(" o2", 1, 7, product="P1"), item("lost", 1, 9), item(None, 2, 1, product=None)]
    t = OrderTables(
        orders=table(spark, "order_headers", orders), items=table(spark, "order_items", items),
        customers=table(spark, "order_customers", [customer("c1", "p1"), customer("c-o2", "p2")]),
        payments=table(spark, "order_payments", [payment("o1", 5), payment("o2\n", 7)]),
        products=table(spark, "product_catalog", [{"product_id": "p1"}]), reviews=table(spark, "order_reviews", []))
    found = repairs.find_repairs(t)
    fixed, names = repairs.repaired_tables(t, found)
    assert sorted(names) == ["order_headers", "order_items", "order_payments", "order_reviews"]
    assert Counter((r.order_id, r.product_id, r.price) for r in fixed.items.collect()) == Counter(
        [("o1", "p1", 5.0), ("o1", "p1", 5.0), ("o2", "p1", 7.0), ("lost", "p1", 9.0), (None, None, 1.0)])
    assert {r.customer_id for r in fixed.orders.collect()} == {"c1", "c-o2", "nobody"}
    assert fixed.items.schema == t.items.schema
    left = Counter((r.relation.split("->")[0], r.cause, r.order_id, r.price) for r in repairs.quarantine(t, found).collect())
    assert left == Counter([("order_items.order_id", "absent", "lost", 9.0), ("order_items.order_id", "null", None, 1.0),
                            ("order_items.product_id", "null", None, 1.0), ("order_headers.customer_id", "absent", "o3", None)])


def test_job_returns_lost_purchases_to_the_fact(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    before = jobs.run_order_fact_exact(spark, folder)
    found = jobs.run_key_repair(spark, folder)
    after = read_published(spark, jobs.gold_root(spark, folder), "order_fact_exact")
    assert found.where("parent_key is not null").count() > 0
    assert before.select("id_pedido").exceptAll(after.select("id_pedido")).count() == 0
    assert after.agg({"total_itens_comprados": "sum"}).first()[0] > before.agg({"total_itens_comprados": "sum"}).first()[0]
    source = jobs.read_tables(spark, folder)
    for name in ("order_items", "order_payments", "order_reviews", "order_headers"):
        copy = read_published(spark, jobs.repaired_root(spark, folder), name)
        assert copy.count() == jobs.checks.by_name(source)[name].count()


@pytest.mark.parametrize("rows", [[], [(None,)]])
def test_nothing_to_repair(spark, rows):
    keys = spark.createDataFrame(rows, "k string")
    assert key_repairs([Relation("r", keys, "k", keys, "k")]).count() == 0
