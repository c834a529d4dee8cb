"""Jobs without a fixed answer, checked against brute-force versions of their laws."""

import math

import pytest
from pyspark.sql import functions as F

from basketry import jobs
from basketry.plans import pricing
from basketry.sources import read_tables


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


def _window(values, p):
    n = len(values)
    return values[max(1, math.ceil((p - 0.001) * n)) - 1], values[min(n, math.ceil((p + 0.001) * n)) - 1]


def _fence_bounds(values):
    """Widest and narrowest (low, high) fences over every allowed choice of approximate Q1 and Q3."""
    q1_lo, q1_hi = _window(values, 0.25)
    q3_lo, q3_hi = _window(values, 0.75)
    choices = [(q1, q3) for q1 in (q1_lo, q1_hi) for q3 in (q3_lo, q3_hi)]
    lows = [q1 - 1.5 * (q3 - q1) for q1, q3 in choices]
    highs = [q3 + 1.5 * (q3 - q1) for q1, q3 in choices]
    return (min(lows), max(highs)), (max(lows), min(highs))


def test_approximate_outliers_respect_the_widest_and_narrowest_fences(spark, sf):
    items = read_tables(spark, sf).items
    rows = items.collect()
    got = pricing.item_outliers_approx(items).collect()
    bounds = {}
    for c in ["price", "freight_value"]:
        bounds[c] = _fence_bounds(sorted(r[c] for r in rows if r[c] is not None))

    def outside(r, c, fence):
        return r[c] is not None and (r[c] < fence[0] or r[c] > fence[1])

    must = [r for r in rows if outside(r, "price", bounds["price"][0]) or outside(r, "freight_value",
                                                                                  bounds["freight_value"][0])]
    got_keys = [(r.order_id, r.product_id, r.price, r.freight_value) for r in got]
    for r in must:
        assert (r.order_id, r.product_id, r.price, r.freight_value) in got_keys
    for r in got:
        assert outside(r, "price", bounds["price"][1]) or outside(r, "freight_value", bounds["freight_value"][1])
    assert len({r.teto_preco for r in got}) == 1 and len({r.teto_frete for r in got}) == 1


def test_approximate_price_distribution_within_rank_bounds(spark, sf):
    items = read_tables(spark, sf).items
    means = sorted(r.mean_price for r in pricing.product_mean_prices(items).collect())
    approx = pricing.product_price_distribution_approx(items).first()
    exact = pricing.product_price_distribution(items).first()
    assert (approx.minimo, approx.maximo) == (means[0], means[-1])
    assert math.isclose(approx.media, exact.media, rel_tol=1e-12)
    for name, p in [("mediana", 0.5), ("q1", 0.25), ("q3", 0.75)]:
        lo, hi = _window(means, p)
        assert lo <= approx[name] <= hi


def test_profile_is_the_full_outer_combination(spark, sf):
    rfm = jobs.run_rfm_features(spark, sf).toPandas().set_index("customer_unique_id")
    carts = jobs.run_cart_patterns(spark, sf).toPandas().set_index("customer_unique_id")
    avgs = jobs.run_customer_cart_averages(spark, sf).toPandas().set_index("customer_unique_id")
    profile = jobs.run_customer_profile(spark, sf).toPandas().set_index("customer_unique_id")
    people = set(rfm.index) | set(carts.index) | set(avgs.index)
    assert set(profile.index) == people and len(profile) == len(people)
    for person in list(people)[:300]:
        row = profile.loc[person]
        if person in rfm.index:
            assert row["m_score"] == rfm.loc[person, "m_score"]
        if person in carts.index:
            assert row["padrao_comportamental_carrinho"] == carts.loc[person, "padrao_comportamental_carrinho"]
        else:
            assert row["padrao_comportamental_carrinho"] is None
        if person in avgs.index:
            assert row["total_itens"] == avgs.loc[person, "total_itens"]


def test_segments_job_is_a_fixed_point_numbered_by_spend(spark, sf):
    seg = jobs.run_customer_segments(spark, sf)
    rfm = jobs.run_rfm_features(spark, sf).where(F.col("monetary").isNotNull())
    rows = seg.join(rfm.select("customer_unique_id", "monetary"), "customer_unique_id").collect()
    assert len(rows) == rfm.count() == seg.count()
    z = ["z_recency", "z_frequency", "z_monetary"]
    groups = {}
    for r in rows:
        groups.setdefault(r.segment, []).append(r)
    assert sorted(groups) == list(range(4))
    means = {s: [sum(r[c] for r in g) / len(g) for c in z] for s, g in groups.items()}
    for r in rows:
        d = {s: sum((r[c] - m[i]) ** 2 for i, c in enumerate(z)) for s, m in means.items()}
        assert d[r.segment] <= min(d.values()) * (1 + 1e-9) + 1e-12
    spend = [sum(r.monetary for r in groups[s]) / len(groups[s]) for s in range(4)]
    assert spend == sorted(spend)
    for c in z:
        values = [r[c] for r in rows]
        mean = sum(values) / len(values)
        assert abs(mean) < 1e-9


def test_churn_list_is_vip_at_risk_with_segments(spark, sf):
    churn = jobs.run_churn_segmentation(spark, sf).collect()
    risk = jobs.run_vip_at_risk(spark, sf).collect()
    assert [r.customer_unique_id for r in churn] == [r.customer_unique_id for r in risk]
    assert all(r.segment is not None for r in churn)
    scored = {r.customer_unique_id: r.segment for r in jobs.run_segment_scoring(spark, sf).collect()}
    assert all(scored[r.customer_unique_id] == r.segment for r in churn)


def test_segment_summary_matches_the_segments(spark, sf):
    summary = jobs.run_customer_segments_summary(spark, sf).collect()
    seg = {r.customer_unique_id: r.segment for r in jobs.run_customer_segments(spark, sf).collect()}
    rfm = {r.customer_unique_id: r for r in jobs.run_rfm_features(spark, sf).collect()}
    assert [r.segment for r in summary] == sorted({s for s in seg.values()})
    for row in summary:
        people = [rfm[p] for p, s in seg.items() if s == row.segment]
        assert row.pessoas == len(people)
        assert math.isclose(row.media_gasto, sum(p.monetary for p in people) / len(people), rel_tol=1e-9)
        risky = sum(1 for p in people if p.m_score is not None and p.m_score >= 4 and p.r_score <= 2)
        assert abs(row.percentual_vip_em_risco - 100 * risky / len(people)) <= 0.005 + 1e-9
