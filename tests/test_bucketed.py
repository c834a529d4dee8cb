"""Tables stored in buckets of the order: the sales fact joins them in place and stays the same."""

import pytest
from test_plans import plan_of

from basketry.plans.orders import order_fact
from basketry.sources import read_tables
from basketry.sources.bucketed import BY_ORDER, read_by_order, write_by_order


@pytest.mark.parametrize("totals, how", [("fan_out", "inner"), ("exact", "left")])
def test_fact_joins_buckets_without_a_shuffle(spark, data_dir, scratch, totals, how):
    t = read_tables(spark, f"{data_dir}/sf0.01")
    folder = write_by_order(t, scratch, buckets=8)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for restarted in (False, True):
            if restarted:  # a new session's catalog starts empty; the files stay
                for name in BY_ORDER:
                    spark.sql(f"DROP TABLE {name}_{folder.rsplit('_', 1)[-1]}")
            by_order = read_by_order(spark, folder, t)
            fact = order_fact(by_order.orders, by_order.customers, by_order.items, by_order.payments, totals=totals, how=how)
            plan = plan_of(fact, "simple")
            assert plan.count("SortMergeJoin") == 3 and plan.count("Exchange") == 2  # both for the join to customers
            assert "Exchange hashpartitioning(order_id" not in plan
            plain = order_fact(t.orders, t.customers, t.items, t.payments, totals=totals, how=how)
            assert fact.exceptAll(plain).count() == plain.exceptAll(fact).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
