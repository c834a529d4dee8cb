"""Invariants between jobs, bounds of the approximate jobs and properties of the segmentation."""

import math

import pytest
from pyspark.sql import functions as F

from basketry import jobs
from basketry.functions.quantiles import exact_percentiles
from basketry.plans import pricing
from basketry.plans import orders as order_plans
from basketry.sources import read_tables


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


def test_fact_rows_equal_orders_minus_lost(spark, sf):
    loss = jobs.run_sales_join_loss(spark, sf).first()
    assert jobs.run_order_fact(spark, sf).count() == loss.mantidos
    assert jobs.run_lost_orders(spark, sf).count() == loss.perdidos
    assert jobs.run_order_fact_left(spark, sf).count() == loss.total_pedidos


def test_exact_revenue_equals_item_prices_of_kept_orders(spark, sf):
    t = read_tables(spark, sf)
    fact = order_plans.order_fact(t.orders, t.customers, t.items, t.payments, totals="exact")
    kept = fact.select(F.col("id_pedido").alias("order_id"))
    items_total = t.items.join(kept, "order_id", "left_semi").agg(F.sum(F.round(F.col("price") * 100))).first()[0]
    assert round(fact.agg(F.sum("faturamento_produtos")).first()[0] * 100) == items_total


def test_report_counts_add_up(spark, sf):
    n = jobs.run_order_fact(spark, sf).count()
    assert jobs.run_orders_by_hour(spark, sf).agg(F.sum("quantidade_pedidos")).first()[0] == n
    assert jobs.run_delay_by_status(spark, sf).agg(F.sum("total_pedidos")).first()[0] == n
    hist = jobs.run_basket_size_distribution(spark, sf).agg(F.sum("quantidade_pedidos")).first()[0]
    assert hist == jobs.run_basket_size_summary(spark, sf).first().total_pedidos


def test_category_months_add_up_to_category_totals(spark, sf):
    monthly = {r[0]: r[1] for r in jobs.run_category_monthly_revenue(spark, sf).groupBy("categoria_produto")
               .agg(F.sum("receita_total_produtos")).collect()}
    for r in jobs.run_category_revenue(spark, sf).collect():
        assert math.isclose(monthly[r.categoria_produto], r.receita_total_produtos, rel_tol=1e-9)


def test_sorted_outputs(spark, sf):
    months = [r.ano_mes for r in jobs.run_monthly_sales(spark, sf).collect()]
    assert months == sorted(m for m in months if m is not None) + [m for m in months if m is None]
    shares = [r.percentual_frete_proporcional for r in jobs.run_freight_share(spark, sf).collect()]
    nulls = [s for s in shares if s is None]
    assert shares[:len(nulls)] == nulls and shares[len(nulls):] == sorted(shares[len(nulls):], reverse=True)
    counts = [r.quantidade_pedidos for r in jobs.run_orders_by_hour(spark, sf).collect()]
    assert counts == sorted(counts, reverse=True)
    top = jobs.run_top_sellers_by_revenue(spark, sf).collect()
    assert [r.posicao for r in top] == list(range(1, len(top) + 1))


def test_results_do_not_depend_on_partitioning(spark, sf):
    t = read_tables(spark, sf)
    a = order_plans.order_fact(t.orders, t.customers, t.items, t.payments)
    b = order_plans.order_fact(t.orders.repartition(3), t.customers.repartition(5),
                               t.items.repartition(7), t.payments.repartition(2))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_exact_percentiles_match_a_brute_force(spark):
    values = [float(v) for v in [5, 1, 1, 3, 9, 9, 9, 2, 7, 7, 4]]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    ordered = sorted(values)

    def brute(p):
        pos = p * (len(ordered) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        return ordered[lo] + (pos - lo) * (ordered[hi] - ordered[lo])

    probs = [0.0, 0.1, 0.25, 0.5, 0.8, 1.0]
    assert exact_percentiles(df, "v", probs) == [brute(p) for p in probs]
    assert exact_percentiles(df.where("v > 100"), "v", [0.5]) == [None]


def test_exact_percentiles_of_several_columns_share_passes(spark):
    from basketry.functions.quantiles import exact_percentiles_of
    df = spark.createDataFrame([(1.0, None, 5), (2.0, None, 5), (4.0, None, 7), (None, None, 9)],
                               "a double, b double, c int")
    got = exact_percentiles_of(df, ["a", "b", "c"], [0.0, 0.5, 0.75])
    assert got == {"a": [1.0, 2.0, 3.0], "b": [None, None, None], "c": [5.0, 6.0, 7.5]}


def test_exact_percentiles_across_many_ranges(spark, monkeypatch):
    from basketry.functions import quantiles
    monkeypatch.setattr(quantiles, "_VALUES_PER_RANGE", 50)
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 1000).cast("double").alias("v"))
    ordered = sorted(r.v for r in df.collect())
    for p in [0.25, 0.5, 0.9]:
        pos = p * (len(ordered) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        expected = ordered[lo] + (pos - lo) * (ordered[hi] - ordered[lo])
        assert exact_percentiles(df, "v", [p]) == [expected]


def test_exact_percentiles_split_ranges_again_and_again(spark, monkeypatch):
    """Few values per range and few parts per split, so that one split isn't enough; copies, infinities and NaN included."""
    from basketry.functions import quantiles
    monkeypatch.setattr(quantiles, "_VALUES_PER_RANGE", 5)
    monkeypatch.setattr(quantiles, "_PARTS", 4)
    split, rounds = quantiles._split, []
    monkeypatch.setattr(quantiles, "_split", lambda counts, r: rounds.append(r.values) or split(counts, r))
    values = [float(i * 7919 % 400) for i in range(1500)] + [-math.inf, math.inf] + [math.nan] * 3
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(4)
    ordered = sorted(values, key=lambda v: (v != v, v))
    ranks = [0, 1, 700, 1500, 1501, 1502, 1504]
    found = quantiles.order_statistics(df, "v", ranks)
    assert [str(found[r]) for r in ranks] == [str(ordered[r]) for r in ranks]
    assert len(set(rounds)) >= 3


def _rank_window(values, p):
    n = len(values)
    lo = values[max(1, math.ceil((p - 0.001) * n)) - 1]
    hi = values[min(n, math.ceil((p + 0.001) * n)) - 1]
    return lo, hi


def test_approximate_quantiles_are_within_rank_bounds(spark, sf):
    t = read_tables(spark, sf)
    got = {(r.column_name, r.percentile): r.value for r in pricing.price_quantiles_approx(t.items).collect()}
    for c in ["price", "freight_value"]:
        values = sorted(r[0] for r in t.items.select(c).where(F.col(c).isNotNull()).collect())
        for p in [0.25, 0.5, 0.75]:
            lo, hi = _rank_window(values, p)
            assert lo <= got[(c, p)] <= hi


def test_approximate_outliers_lie_between_the_fence_bounds(spark, sf):
    t = read_tables(spark, sf)
    exact = {tuple(r) for r in pricing.item_outliers(t.items).select("order_id", "price", "freight_value").collect()}
    approx = {tuple(r) for r in pricing.item_outliers_approx(t.items).select("order_id", "price", "freight_value").collect()}
    assert len(exact ^ approx) <= 0.01 * max(1, len(exact))


def test_approximate_distinct_counts_within_five_percent(spark, sf):
    fact = jobs._fact(spark, sf, totals="exact")
    exact = {r[0]: r[1] for r in fact.groupBy(F.date_format("data_compra", "yyyy-MM"))
             .agg(F.count_distinct("id_unico_cliente")).collect()}
    for r in jobs.run_monthly_buyers_approx(spark, sf).collect():
        assert abs(r.clientes_aprox - exact[r.ano_mes]) <= 0.05 * exact[r.ano_mes]


def test_rfm_scores_follow_the_cut_points(spark, sf):
    rfm = jobs.run_rfm_features(spark, sf).collect()
    assert all(1 <= r.r_score <= 5 and 1 <= r.f_score <= 5 for r in rfm if r.recency_days is not None)
    by_value = {}
    for r in rfm:
        by_value.setdefault(r.frequency, set()).add(r.f_score)
    assert all(len(s) == 1 for s in by_value.values())
    recent = sorted((r.recency_days, r.r_score) for r in rfm if r.recency_days is not None)
    assert all(a[1] >= b[1] for a, b in zip(recent, recent[1:]))


def test_vip_at_risk_is_a_filter_of_rfm(spark, sf):
    rfm = {r.customer_unique_id for r in jobs.run_rfm_features(spark, sf).collect() if r.m_score and r.m_score >= 4
           and r.r_score is not None and r.r_score <= 2}
    risk = jobs.run_vip_at_risk(spark, sf).collect()
    assert {r.customer_unique_id for r in risk} == rfm
    assert [r.monetary for r in risk] == sorted((r.monetary for r in risk), reverse=True)


def _planted(spark, k=3, per=60):
    import random
    rnd = random.Random(7)
    rows = []
    centres = [(5, 1, 20.0), (200, 3, 500.0), (600, 12, 5000.0)][:k]
    for j, (r, f, m) in enumerate(centres):
        for i in range(per):
            rows.append((f"p{j}-{i}", max(0, int(r * rnd.uniform(0.9, 1.1))), max(1, int(f * rnd.uniform(0.9, 1.1))),
                         m * rnd.uniform(0.9, 1.1), j))
    return spark.createDataFrame(rows, "customer_unique_id string, recency_days int, frequency bigint, "
                                       "monetary double, planted int")


def test_ingest_accounts_for_every_row(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.01"
    summary = jobs.run_silver_ingest(spark, tables_dir).collect()
    t = read_tables(spark, tables_dir)
    sizes = {"order_headers": t.orders, "order_customers": t.customers, "order_items": t.items,
             "order_payments": t.payments, "product_catalog": t.products, "order_reviews": t.reviews}
    for name, df in sizes.items():
        assert sum(r.n_rows for r in summary if r.table_name == name) == df.count()


def test_rebuilt_marts_have_the_jobs_row_counts(spark, sf):
    from test_schemas import SCHEMAS
    report = jobs.run_marts_rebuild(spark, sf)
    assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in report.schema.fields) == SCHEMAS["marts_rebuild"]
    counts = {r.mart: r.row_count for r in report.collect()}
    assert len(counts) == 16
    for name in ["order_fact", "item_outliers", "cart_patterns", "freight_share", "repeat_customers"]:
        assert counts[name] == getattr(jobs, f"run_{name}")(spark, sf).count()
    assert spark.table("monthly_sales").count() == counts["monthly_sales"]


def test_seller_buyer_estimates_within_five_percent(spark, sf):
    t = read_tables(spark, sf)
    delivered = t.orders.where(F.col("status_pedido") == "delivered").select("order_id", "customer_id")
    exact = {r[0]: (r[1], r[2]) for r in t.items.where(F.col("seller_id").isNotNull())
             .join(delivered, "order_id").join(t.customers, "customer_id").groupBy("seller_id")
             .agg(F.count(F.lit(1)), F.count_distinct("customer_unique_id")).collect()}
    for r in jobs.run_seller_buyers_approx(spark, sf).collect():
        items, buyers = exact[r.seller_id]
        assert r.itens == items and abs(r.clientes_aprox - buyers) <= 0.05 * buyers
