"""Hand-computed values of the reports, over three orders made up for the tests.

o1 arrives in time, o2 five days late, o3 is on its way and holds a product that isn't in the catalog.
"""

import pytest
from builders import customer, item, order, payment, product, table, ts

from basketry.plans import customers, orders, pricing, reviews
from basketry.sources import ingest
from basketry.sources.tables import OrderTables


@pytest.fixture(scope="module")
def t(spark):
    heads = [order("o1", "c1", delivered="2018-01-12 10:00:00"),
             order("o2", "c2", bought="2018-01-15 10:00:00", delivered="2018-01-25 10:00:00"),
             order("o3", "c3", "shipped", bought="2018-02-01 10:00:00")]
    heads[0]["data_envio_transportadora"] = ts("2018-01-11 00:00:00")
    heads[1]["data_envio_transportadora"] = ts("2018-01-18 00:00:00")
    items = [item("o1", 1, 10, 1), item("o1", 2, 20, 2), item("o2", 1, 5, 0.5, "p2", "s2"), item("o3", 1, 7, 0, "px")]
    review = {"created_at": ts("2018-02-01 00:00:00"), "updated_at": ts("2018-02-01 00:00:00")}
    return OrderTables(
        orders=table(spark, "order_headers", heads),
        customers=table(spark, "order_customers", [customer("c1", "u1", "a"), customer("c2", "u2", "b", "RJ"), customer("c3", "u1", "c")]),
        items=table(spark, "order_items", [dict(i, shipping_limit_date=ts("2018-01-15 00:00:00")) for i in items]),
        payments=table(spark, "order_payments", [payment("o1", 30), payment("o1", 3, "voucher", 2), payment("o2", 5, "boleto"),
                                                 payment("o3", 8, installments=3)]),
        products=table(spark, "product_catalog", [product("p1"), product("p2", "jogos")]),
        reviews=table(spark, "order_reviews", [
            dict(review, review_id="r1", order_id="o1", review_score=5, review_comment_message=" ótimo\n"),
            dict(review, review_id="r2", order_id="o2", review_score=4, review_comment_message="x"),
            dict(review, review_id="r2", order_id="o2", review_score=1, review_comment_message="\t ", updated_at=ts("2018-03-01 00:00:00"))]))


@pytest.fixture(scope="module")
def fact(t):
    return orders.order_fact(t.orders, t.customers, t.items, t.payments, totals="exact")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_customer_cart_averages(t):
    assert rows(customers.customer_cart_averages(t.orders, t.customers, t.items)) == [("u1", 2, 3, 1.5, 18.5), ("u2", 1, 1, 1.0, 5.0)]


def test_dashboard(fact):
    (row,) = rows(orders.dashboard_kpis(fact))
    assert row == (3, 2, 42.0, 46.0, pytest.approx(46 / 3), 2, 50.0)


def test_delivery_by_state(fact):
    assert rows(orders.state_delivery_performance(fact)) == [("RJ", 1, 1, 10.0, 1, 100.0, 5.0), ("SP", 2, 1, 2.0, 0, 0.0, None)]


def test_reconciliation(fact):
    assert rows(orders.payment_reconciliation(fact)) == [("o2", 5.5, 5.0, -0.5, "pago a menor"), ("o3", 7.0, 8.0, 1.0, "pago a maior")]


def test_cohorts(fact):
    assert rows(customers.purchase_cohorts(fact)) == [("2018-01", 0, 2, 2, 100.0), ("2018-01", 1, 1, 2, 50.0)]


def test_payments_and_sellers(t):
    assert rows(pricing.payment_method_mix(t.payments)) == [
        ("boleto", 1, 1, 5.0, 5.0, 1.0), ("credit_card", 2, 2, 38.0, 19.0, 2.0), ("voucher", 1, 1, 3.0, 3.0, 1.0)]
    assert rows(pricing.top_sellers_by_revenue(t.items, t.orders)) == [(1, "s1", 30.0, 2, 1), (2, "s2", 5.0, 1, 1)]
    assert rows(pricing.seller_dispatch_performance(t.items, t.orders)) == [("s1", 2, 1, 0, 0.0), ("s2", 1, 1, 1, 100.0)]


def test_categories(t):
    assert rows(pricing.category_revenue(t.items, t.products, t.orders)) == [("casa", 1, 30.0, 15.0), ("jogos", 1, 5.0, 5.0)]
    assert rows(pricing.category_monthly_revenue(t.items, t.products, t.orders)) == [
        ("2018-01", "casa", 1, 2, 30.0), ("2018-01", "jogos", 1, 1, 5.0)]


def test_reviews(t, fact):
    late, on_time = "Com Atraso", "No Prazo"
    assert rows(reviews.review_delay_impact(t.reviews, fact)) == [(late, 1, 1.0, 100.0), (on_time, 1, 5.0, 0.0)]
    assert rows(reviews.review_text_quality(t.reviews, fact)) == [(late, 1, 0, 0.0, None), (on_time, 1, 1, 100.0, 5.0)]


def test_ingest_keeps_valid_rows_and_says_why_others_go(spark):
    good, other = "0" * 32, "a" * 32
    heads = [order(good, good), order(good, good), order(other + "\n", good), order(other, good, status="Delivered"),
             order(other, good, delivered="2017-01-01 00:00:00"), order(other, None) | {"customer_id": None}]
    accepted, rejected = ingest.classify(table(spark, "order_headers", heads), "order_headers")
    assert [r.order_id for r in accepted.collect()] == [good]
    assert {r.motivo_rejeicao: r.n_linhas for r in rejected.collect()} == {
        "linha_repetida": 1, "chave_invalida": 1, "status_invalido": 1, "entrega_antes_da_compra": 1, "cliente_invalido": 1}
