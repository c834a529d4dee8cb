"""Streams fed in several arrivals, with a restart between them, end equal to the batch jobs."""

import os

from builders import customer, item, order, payment, table, ts

from basketry.operators.keyed_table import KeyedTable
from basketry.operators.publish import published_path, read_published
from basketry.plans import orders as order_plans
from basketry.plans.reviews import latest_versions
from basketry.streaming import jobs as streams
from basketry.streaming import sales


def _land(df, folder, part):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={part}")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_review_stream_keeps_newest_across_restarts(spark, scratch):
    src, root = f"{scratch}/reviews", f"{scratch}/state"
    base = {"review_id": "r1", "order_id": "o1", "created_at": ts("2018-01-01 00:00:00")}
    first = [dict(base, review_score=1, updated_at=ts("2018-01-05 00:00:00")),
             dict(base, review_id="r2", review_score=4, updated_at=ts("2018-01-02 00:00:00"))]
    late_older = [dict(base, review_score=5, updated_at=ts("2018-01-03 00:00:00")),
                  dict(base, review_id="r2", review_score=2, updated_at=ts("2018-01-09 00:00:00"))]
    _land(table(spark, "order_reviews", first), src, 1)
    streams.review_upsert_stream(spark, src, root).awaitTermination()
    _land(table(spark, "order_reviews", late_older), src, 2)
    streams.review_upsert_stream(spark, src, root).awaitTermination()
    streams.review_upsert_stream(spark, src, root).awaitTermination()
    got = {r.review_id: r.review_score for r in streams.current_reviews(spark, root).collect()}
    assert got == {"r1": 1, "r2": 2}
    everything = table(spark, "order_reviews", first + late_older)
    assert _same(streams.current_reviews(spark, root), latest_versions(everything))


def test_payment_stream_drops_exact_repeats_only(spark, scratch):
    src, root = f"{scratch}/payments", f"{scratch}/state"
    a = [payment("o1", 10.0), payment("o1", 10.0), payment("O1", 10.0)]
    b = [payment("o1", 10.0), payment("o2", 3.0, kind=None)]
    _land(table(spark, "order_payments", a), src, 1)
    streams.payments_dedup_stream(spark, src, root).awaitTermination()
    _land(table(spark, "order_payments", b), src, 2)
    streams.payments_dedup_stream(spark, src, root).awaitTermination()
    assert streams.landed_payments(spark, root).count() == 3


def test_daily_counts_include_late_rows(spark, scratch):
    src, root = f"{scratch}/orders", f"{scratch}/state"
    _land(table(spark, "order_headers", [order("o1", bought="2018-03-01 10:00:00"),
                                         order("o2", bought="2018-03-02 10:00:00", status="shipped")]), src, 1)
    streams.daily_orders_stream(spark, src, root).awaitTermination()
    _land(table(spark, "order_headers", [order("o3", bought="2018-03-01 23:00:00"),
                                         order("o4", bought=None)]), src, 2)
    streams.daily_orders_stream(spark, src, root).awaitTermination()
    got = {(str(r.data) if r.data else None): (r.pedidos, r.entregues)
           for r in streams.daily_orders(spark, root).collect()}
    assert got == {"2018-03-01": (2, 2), "2018-03-02": (1, 0), None: (1, 1)}


def test_incremental_fact_and_months_match_batch(spark, scratch):
    root = f"{scratch}/state"
    src = {t: f"{scratch}/{t}" for t in ["order_headers", "order_customers", "order_items", "order_payments"]}
    for folder in src.values():
        os.makedirs(folder)
    arrivals = [
        {"order_headers": [order("o1", bought="2018-01-05 10:00:00"), order("o2", bought="2018-02-01 10:00:00")],
         "order_items": [item("o1", 1, 10.0)]},
        {"order_customers": [customer("c-o1", "u1"), customer("c-o2", "u2")],
         "order_payments": [payment("o1", 4.0), payment("o2", 7.0)]},
        {"order_items": [item("o1", 2, 5.0), item("o2", 1, 3.0), item("o2", 1, 3.0)],
         "order_payments": [payment("o1", 6.0, seq=2)]},
    ]
    gold, reports = f"{scratch}/gold", []
    everything = {t: [] for t in src}
    for i, batch in enumerate(arrivals):
        for t, rows in batch.items():
            everything[t] += rows
            _land(table(spark, t, rows), src[t], i)
        streams.order_fact_stream(spark, src, root, publish_to=gold).awaitTermination()
        reports.append(published_path(spark, gold, "monthly_sales"))
    full = {t: table(spark, t, rows) for t, rows in everything.items()}
    batch_fact = order_plans.order_fact(full["order_headers"], full["order_customers"], full["order_items"],
                                        full["order_payments"], totals="fan_out")
    assert _same(streams.current_fact(spark, root, totals="fan_out"), batch_fact)
    assert len(set(reports)) == len(arrivals)  # published anew with each batch
    months = [tuple(r) for r in streams.current_monthly_sales(spark, gold).collect()]
    assert months == [tuple(r) for r in order_plans.monthly_sales(batch_fact).collect()]
    assert months == [("2018-01", 1, 30.0), ("2018-02", 1, 6.0)]


def test_file_without_rows_neither_stops_the_fact_nor_its_restart(spark, scratch):
    root = f"{scratch}/state"
    src = {t: f"{scratch}/{t}" for t in ["order_headers", "order_customers", "order_items", "order_payments"]}
    for folder in src.values():
        os.makedirs(folder)
    _land(table(spark, "order_items", []), src["order_items"], 0)
    streams.order_fact_stream(spark, src, root).awaitTermination()
    for t, rows in {"order_headers": [order("o1")], "order_customers": [customer("c-o1", "u1")],
                    "order_items": [item("o1", 1, 10.0)], "order_payments": [payment("o1", 11.0)]}.items():
        _land(table(spark, t, rows), src[t], 1)
    streams.order_fact_stream(spark, src, root).awaitTermination()
    assert [r.id_pedido for r in streams.current_fact(spark, root).collect()] == ["o1"]


def test_replayed_batch_counts_and_publishes_once(spark, scratch):
    def batch(**tables):
        return {t: table(spark, t, tables.get(t, [])) for t in sales.TABLES}

    first = batch(order_headers=[order("o1")], order_customers=[customer("c-o1", "u1")], order_items=[item("o1", 1, 10.0)])
    second = batch(order_items=[item("o1", 2, 5.0)], order_payments=[payment("o1", 4.0), payment("o1", 12.0, "boleto", seq=2)])
    for n, rows in [(0, first), (1, second), (1, second)]:
        sales.merge_arrivals(spark, scratch, rows, n, publish_to=scratch)
        path = published_path(spark, scratch, "monthly_sales")
        if n == 1:
            assert (fact := sales.current_fact(spark, scratch).collect())[0].total_itens_comprados == 2 and len(fact) == 1
            assert (fact[0].valor_efetivamente_pago, fact[0].formas_pagamento) == (16.0, "boleto, credit_card")
            assert [tuple(r) for r in read_published(spark, scratch, "monthly_sales").collect()] == [("2018-01", 1, 30.0)]
    sales.merge_arrivals(spark, scratch, second, 1, publish_to=scratch)
    assert published_path(spark, scratch, "monthly_sales") == path


def test_merge_reads_and_rewrites_only_touched_buckets(spark, scratch):
    def greatest(rows):
        return rows.groupBy("k").agg({"v": "max"}).toDF("k", "v")

    KeyedTable(spark, scratch, ["k"], "k int, v int", 16).merge(spark.range(200).selectExpr("int(id) k", "1 v"), greatest, 0)
    t = KeyedTable(spark, scratch, ["k"], "k int, v int", 3)  # the first count of buckets stays
    assert t.buckets == 16 and t.next_version() == 1
    before = {f.split("/rows/")[1] for f in t.read().inputFiles()}
    _, touched = t.merge(spark.createDataFrame([(7, 5), (None, 2)], "k int, v int"), greatest, 1)
    after = {f.split("/rows/")[1] for f in t.read().inputFiles()}
    assert len(touched) <= 2 and len(before - after) <= 2
    assert {f.split("bucket=")[1].split("/")[0] for f in t.read(touched, before=1).inputFiles()} <= {str(b) for b in touched}
    assert t.read().count() == 201 and t.read().where("k = 7").first().v == 5 and t.read(before=1).where("v > 1").count() == 0
