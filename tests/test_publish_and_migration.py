"""Versioned publishing and verified type migrations."""

import pytest
from builders import product, table
from pyspark.sql import functions as F

from basketry import jobs
from basketry.operators import migration
from basketry.operators.publish import commit, publish, published_path, published_paths, read_published, register_views, withdraw
from basketry.plans import checks, marts
from basketry.sources import read_tables
from basketry.sources.tables import OrderTables, with_tables


def test_each_publish_replaces_the_table_whole(spark, scratch):
    publish(spark.range(5), scratch, "t")
    publish(spark.range(2), scratch, "t")
    assert read_published(spark, scratch, "t").count() == 2
    assert published_path(spark, scratch, "other") is None


def test_a_failed_publish_leaves_the_previous_version(spark, scratch):
    publish(spark.range(3), scratch, "t")
    bad = spark.range(3).select((F.lit(1) / (F.col("id") - F.col("id"))).cast("long").alias("id"))
    with pytest.raises(Exception):
        publish(bad, scratch, "t")
    assert read_published(spark, scratch, "t").count() == 3


def _products(spark, weights):
    rows = [dict(product(f"p{i}"), product_name_length=10, product_description_length=100,
                 product_weight_g=w, product_length_cm=1, product_height_cm=2, product_width_cm=3)
            for i, w in enumerate(weights)]
    empty = spark.createDataFrame([], "x int")
    return OrderTables(*([empty] * 4), products=table(spark, "product_catalog", rows), reviews=empty)


def test_products_migration_writes_a_verified_copy(spark, scratch):
    t = _products(spark, [100, None, 0, 2500])
    report = checks.migrate(spark, t, "product_catalog", scratch).collect()
    assert all(r.migrated and r.passed and r.type_after == "int" for r in report)
    copy = read_published(spark, scratch, "product_catalog")
    assert copy.count() == 4 and dict(copy.dtypes)["product_weight_g"] == "int"


def test_products_migration_refuses_values_that_do_not_fit(spark, scratch):
    t = _products(spark, [100, 3_000_000_000])
    report = checks.migrate(spark, t, "product_catalog", scratch).collect()
    assert not any(r.migrated or r.passed for r in report)
    assert all(r.type_after is None and r.rows_after is None for r in report)
    assert published_path(spark, scratch, "product_catalog") is None
    assert {r.rows_before for r in report} == {2}


def test_items_migration_report(spark, data_dir, scratch):
    from test_schemas import SCHEMAS

    report = checks.migrate(spark, read_tables(spark, f"{data_dir}/sf0.001"), "order_items", scratch)
    assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in report.schema.fields) == SCHEMAS[
        "items_type_migration"]
    rows = {r.column_name: r for r in report.collect()}
    assert list(rows) == ["order_item_id", "price", "freight_value"]
    assert rows["order_item_id"].type_after == "double" and all(r.migrated and r.passed for r in rows.values())
    copy = read_published(spark, scratch, "order_items")
    source = read_tables(spark, f"{data_dir}/sf0.001").items
    assert copy.count() == source.count()
    assert copy.drop("order_item_id").exceptAll(source.drop("order_item_id")).count() == 0


def test_swapped_values_are_found(spark, scratch, monkeypatch):
    t = _products(spark, [100, 200])
    checks.migrate(spark, t, "product_catalog", scratch)
    good = published_path(spark, scratch, "product_catalog")
    write = migration.write_version

    def swapping(df, root, name):  # a copy with two weights swapped, made up for this test
        return write(df.withColumn("product_weight_g", F.lit(300) - F.col("product_weight_g")), root, name)

    monkeypatch.setattr(migration, "write_version", swapping)
    report = checks.migrate(spark, t, "product_catalog", scratch).collect()
    assert all(r.passed for r in report) and not any(r.migrated for r in report)
    assert published_path(spark, scratch, "product_catalog") == good


def test_withdrawn_tables_are_gone_until_published_again(spark, scratch):
    for name in ("a", "b"):
        publish(spark.range(3), scratch, name)
    register_views(spark, scratch, ["a", "b"])
    old = withdraw(spark, scratch, ["a", "never"])
    assert list(old) == ["a"] and published_path(spark, scratch, "a") is None
    assert not spark.catalog.tableExists("a") and spark.table("b").count() == 3
    commit(spark, scratch, old)
    assert read_published(spark, scratch, "a").count() == 3


def test_each_mart_reads_only_the_columns_it_names(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/sf0.001")
    for name, reads in marts.READS.items():
        tables = {table: df.select(*sorted(reads.get(table, {df.columns[0]}))) for table, df in checks.by_name(t).items()}
        assert list(marts.build(with_tables(t, tables), lambda _, df: df, [name])) == [name]
    assert marts.readers({"product_catalog": ["product_weight_g"]}) == []
    assert "repeat_customers" not in marts.readers({"order_items": ["order_item_id"]})


def test_marts_on_orders_share_one_join(spark, data_dir):
    folder, alone = f"{data_dir}/sf0.001", ["order_fact_exact", "order_fact_left", "cart_patterns", "customer_cart_averages",
                                            "order_baskets", "repeat_customers"]
    made = marts.build(read_tables(spark, folder), lambda _, df: df, alone)
    for name, df in made.items():
        assert "Join" not in df._jdf.queryExecution().optimizedPlan().toString()
        same = getattr(jobs, f"run_{name}")(spark, folder)
        assert df.dtypes == same.dtypes
        assert df.exceptAll(same).isEmpty() and same.exceptAll(df).isEmpty()


def test_type_policy_refuses_one_table_and_publishes_every_mart_again(spark, data_dir, tmp_path):
    source = read_tables(spark, f"{data_dir}/sf0.001")
    t = with_tables(source, {
        "order_payments": source.payments.withColumn("payment_sequential", F.lit(2**31).cast("long")),
        "product_catalog": source.products.withColumn("product_weight_g", F.lit(2**53).cast("long"))})
    folder = f"{tmp_path}/tables"  # names the outputs
    jobs.rebuild_marts(spark, folder, source)
    gold = jobs.gold_root(spark, folder)
    before = published_paths(spark, gold, jobs.MARTS)
    report = jobs.migrate_to_policy(spark, folder, t).collect()
    assert len(report) == sum(len(df.columns) for df in checks.by_name(t).values())
    by_table = {r.table_name: r.migrated for r in report}
    assert [name for name, good in by_table.items() if not good] == ["order_payments"]
    rows = {(r.table_name, r.column_name): r for r in report}
    refused = rows["order_payments", "payment_sequential"]
    assert refused.n_fail == refused.rows_before == t.payments.count()
    assert (refused.type_after, refused.rows_after, refused.nulls_after) == (None, None, None)
    item = rows["order_items", "order_item_id"]
    assert (item.role, item.type_before, item.type_after, item.n_fail) == ("measure", "bigint", "double", 0)
    assert item.rows_after == item.rows_before == source.items.count()
    assert {(r.role, r.type_after) for r in report if r.table_name == "order_reviews"} == {
        ("identifier", "string"), ("other", "smallint"), ("other", "string"), ("other", "timestamp_ntz")}
    after = published_paths(spark, gold, jobs.MARTS)
    assert set(after) == set(before) == set(jobs.MARTS)
    assert after["order_fact"] != before["order_fact"]
    assert after["category_revenue"] == before["category_revenue"]
    assert dict(read_published(spark, gold, "item_outliers").dtypes)["order_item_id"] == "double"


def test_marts_return_when_a_migration_fails(spark, data_dir, tmp_path, monkeypatch):
    t, folder = read_tables(spark, f"{data_dir}/sf0.001"), f"{tmp_path}/tables"
    jobs.rebuild_marts(spark, folder, t, ["freight_share", "monthly_sales"])
    before = published_paths(spark, jobs.gold_root(spark, folder), jobs.MARTS)
    monkeypatch.setattr(jobs.type_policy, "write_copy", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.migrate_to_policy(spark, folder, t)
    assert published_paths(spark, jobs.gold_root(spark, folder), jobs.MARTS) == before
    assert spark.table("freight_share").count() > 0
