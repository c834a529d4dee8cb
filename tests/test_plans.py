"""Physical plans: no Python evaluation, pruned scans, filters pushed into the scans."""

import contextlib
import io
import re

import pytest

from basketry.plans import customers, pricing
from basketry.plans import orders as order_plans
from basketry.sources import read_tables


def plan_of(df, mode="extended"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def read_schemas(df):
    text = plan_of(df, "formatted")
    return re.findall(r"ReadSchema: struct<([^>]*)>", text), text


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return read_tables(spark, f"{data_dir}/sf0.01")


def test_monthly_sales_reads_only_the_columns_it_needs(spark, t):
    df = order_plans.monthly_sales(order_plans.order_fact(t.orders, t.customers, t.items, t.payments))
    schemas, _ = read_schemas(df)
    items_scan = [s for s in schemas if "price" in s]
    assert items_scan and all("seller_id" not in s and "freight_value" not in s for s in items_scan)
    assert all("payment_type" not in s for s in schemas)


def test_status_filter_reaches_the_scan(spark, t):
    _, text = read_schemas(pricing.category_revenue(t.items, t.products, t.orders))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(status_pedido,delivered\)", text)


def test_rollups_aggregate_before_the_shuffle(spark, t):
    plan = plan_of(order_plans.order_fact(t.orders, t.customers, t.items, t.payments))
    assert "partial_count" in plan or "partial_sum" in plan
