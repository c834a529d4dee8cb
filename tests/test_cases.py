"""Hand-computed cases pinning the semantics of the marts and checks."""

import pytest
from builders import customer, item, order, payment, product, table, ts
from pyspark.sql import functions as F

from basketry.functions import round_ratio
from basketry.operators import quality
from basketry.operators.migration import cast_audit, retype_columns
from basketry.plans import  checks, customers, pricing
from basketry.plans import orders as order_plans
from basketry.sources.tables import OrderTables


def frames(spark, orders=(), custs=(), items=(), pays=(), prods=(), reviews=()):
    return OrderTables(orders=table(spark, "order_headers", list(orders)),
                       customers=table(spark, "order_customers", list(custs)),
                       items=table(spark, "order_items", list(items)),
                       payments=table(spark, "order_payments", list(pays)),
                       products=table(spark, "product_catalog", list(prods)),
                       reviews=table(spark, "order_reviews", list(reviews)))


def fact(t, **kw):
    return order_plans.order_fact(t.orders, t.customers, t.items, t.payments, **kw)


def test_fan_out_and_exact_totals(spark):
    t = frames(spark, [order("o1")], [customer("c-o1", "u1")], [item("o1", 1, 10.0, 1.0), item("o1", 2, 20.0, 2.0)],
               [payment("o1", 30.0, "credit_card"), payment("o1", 3.0, "voucher", seq=2)])
    r = fact(t).first()
    assert (r.total_itens_comprados, r.faturamento_produtos, r.custo_frete, r.valor_total_pedido_calculado,
            r.valor_efetivamente_pago, r.formas_pagamento) == (4, 60.0, 6.0, 66.0, 66.0, "credit_card, voucher")
    e = fact(t, totals="exact").first()
    assert (e.total_itens_comprados, e.faturamento_produtos, e.custo_frete, e.valor_total_pedido_calculado,
            e.valor_efetivamente_pago) == (2, 30.0, 3.0, 33.0, 33.0)


def test_days_are_whole_24_hour_periods(spark):
    t = frames(spark,
               [order("o1", bought="2018-01-01 23:00:00", delivered="2018-01-02 01:00:00"),
                order("o2", promised="2018-01-20 00:00:00", delivered="2018-01-20 23:00:00"),
                order("o3", promised="2018-01-20 00:00:00", delivered="2018-01-21 00:00:00"),
                order("o4", delivered=None),
                order("o5", bought="2018-01-03 22:00:00", delivered="2018-01-01 23:00:00")],
               [customer(f"c-o{i}", f"u{i}") for i in range(1, 6)],
               [item(f"o{i}", 1, 5.0) for i in range(1, 6)], [payment(f"o{i}", 6.0) for i in range(1, 6)])
    rows = {r.id_pedido: r for r in order_plans.delivery_outcome(fact(t)).collect()}
    assert rows["o1"].dias_entrega_real == 0
    assert (rows["o2"].dias_atraso, rows["o2"].situacao_logistica) == (0, "No Prazo")
    assert (rows["o3"].dias_atraso, rows["o3"].situacao_logistica) == (1, "Com Atraso")
    assert (rows["o4"].dias_entrega_real, rows["o4"].dias_atraso, rows["o4"].situacao_logistica) == (
        None, 0, "Sem informação de entrega / Retido")
    assert rows["o5"].dias_entrega_real == -1
    assert rows["o5"].situacao_logistica == "No Prazo"


def test_left_fact_keeps_incomplete_orders(spark):
    t = frames(spark, [order("full"), order("noitems"), order("nopay"), order("nocust", customer_id="zz")],
               [customer("c-full", "u1"), customer("c-noitems", "u2"), customer("c-nopay", "u3")],
               [item("full", 1, 10.0), item("full", 2, 5.0), item("nopay", 1, 7.0), item("nocust", 1, 1.0)],
               [payment("full", 8.0), payment("full", 9.0, seq=2), payment("noitems", 4.0), payment("nocust", 2.0)])
    rows = {r.id_pedido: r for r in fact(t, how="left").collect()}
    assert len(rows) == 4
    assert (rows["full"].total_itens_comprados, rows["full"].faturamento_produtos,
            rows["full"].valor_efetivamente_pago) == (4, 30.0, 34.0)
    assert (rows["noitems"].total_itens_comprados, rows["noitems"].faturamento_produtos,
            rows["noitems"].valor_efetivamente_pago) == (0, None, 4.0)
    assert (rows["nopay"].faturamento_produtos, rows["nopay"].valor_efetivamente_pago,
            rows["nopay"].formas_pagamento, rows["nopay"].numero_max_parcelas) == (7.0, None, None, None)
    assert rows["nocust"].id_unico_cliente is None and rows["nocust"].faturamento_produtos == 1.0


def _outlier_items(spark, prices, freights):
    return table(spark, "order_items", [item(f"o{i}", 1, p, f) for i, (p, f) in enumerate(zip(prices, freights))])


def test_outlier_fences_and_reasons(spark):
    items = _outlier_items(spark, [1, 10, 11, 12, 13, 14, 100], [5] * 7)
    rows = sorted((r.price, r.motivo_outlier, r.teto_preco) for r in pricing.item_outliers(items).collect())
    assert rows == [(1.0, "Preço Abaixo do Limite", 18.0), (100.0, "Preço Acima do Limite", 18.0)]
    items = _outlier_items(spark, [1, 10, 11, 12, 13, 14, 100], [5] * 6 + [50])
    rows = {r.price: r.motivo_outlier for r in pricing.item_outliers(items).collect()}
    assert rows[100.0] == "Preço Acima do Limite"


def test_outliers_keep_repeated_rows_and_skip_nulls(spark):
    items = _outlier_items(spark, [1, 10, 11, 12, 12, 13, 14, 100, 100, None], [5] * 10)
    rows = [r.price for r in pricing.item_outliers(items).collect()]
    assert sorted(rows) == [1.0, 100.0, 100.0]


def test_three_tickets_differ(spark):
    t = frames(spark, [order("o1"), order("o2")], [customer("c-o1", "u1"), customer("c-o2", "u1")],
               [item("o1", 1, 10.0), item("o2", 1, 10.0)],
               [payment("o1", 10.0), payment("o1", 10.0, seq=2), payment("o2", 40.0)], [product("p1")])
    rep = customers.repeat_customers(t.orders, t.customers, t.payments).first()
    assert (rep.gasto_total, rep.ticket_medio, rep.total_pedidos, rep.classificacao) == (60.0, 20.0, 2, "Retornou uma vez")
    cart = customers.cart_patterns(t.orders, t.customers, t.items, t.payments, t.products).first()
    assert cart.ticket_medio_cliente == 30.0


def test_person_in_two_cities_is_split(spark):
    t = frames(spark, [order("o1"), order("o2")],
               [customer("c-o1", "u1", city="a"), customer("c-o2", "u1", city="b")],
               pays=[payment("o1", 1.0), payment("o2", 1.0)])
    assert customers.repeat_customers(t.orders, t.customers, t.payments).count() == 0


def test_ticket_rounding_modes(spark):
    t = frames(spark, [order("o1"), order("o2")], [customer("c-o1", "u1"), customer("c-o2", "u1")],
               [item("o1", 1, 0.25), item("o2", 1, 0.0)], [payment("o1", 0.25), payment("o2", 0.0)],
               [product("p1")])
    cart = customers.cart_patterns(t.orders, t.customers, t.items, t.payments, t.products).first()
    avg = customers.customer_cart_averages(t.orders, t.customers, t.items).first()
    assert cart.ticket_medio_cliente == 0.12
    assert avg.ticket_medio == 0.13


def test_cart_classes_use_the_unrounded_mean(spark):
    sizes = {"u1": [1], "u2": [1, 2], "u3": [3], "u4": [3, 4]}
    orders, custs, items, pays = [], [], [], []
    for person, counts in sizes.items():
        for j, n in enumerate(counts):
            oid = f"{person}-{j}"
            orders.append(order(oid))
            custs.append(customer(f"c-{oid}", person))
            items += [item(oid, k + 1, 1.0) for k in range(n)]
            pays.append(payment(oid, 1.0))
    t = frames(spark, orders, custs, items, pays, [product("p1")])
    got = {r.customer_unique_id: r.padrao_comportamental_carrinho[0]
           for r in customers.cart_patterns(t.orders, t.customers, t.items, t.payments, t.products).collect()}
    assert got == {"u1": "1", "u2": "2", "u3": "2", "u4": "3"}


def test_categories_add_up_and_null_status_is_dropped(spark):
    t = frames(spark, [order("o1"), order("o2"), order("o3", status=None)],
               [customer(f"c-o{i}", "u1") for i in (1, 2, 3)],
               [item("o1", 1, 1.0, product="p1"), item("o2", 1, 1.0, product="p1"), item("o3", 1, 1.0, product="p1")],
               [payment(f"o{i}", 1.0) for i in (1, 2, 3)], [product("p1", "casa")])
    cart = customers.cart_patterns(t.orders, t.customers, t.items, t.payments, t.products).first()
    assert (cart.total_categorias_exploradas, cart.total_pedidos) == (2, 2)
    avg = customers.customer_cart_averages(t.orders, t.customers, t.items).first()
    assert avg.total_pedidos == 3


def test_per_product_mean_price_distribution(spark):
    items = table(spark, "order_items", [item("o1", 1, 10.0, product="A"), item("o2", 1, 30.0, product="A"),
                                         item("o3", 1, 40.0, product="B"), item("o4", 1, 90.0, product="C"),
                                         item("o5", 1, None, product="D")])
    r = pricing.product_price_distribution(items).first()
    assert tuple(r) == (50.0, 40.0, 30.0, 65.0, 20.0, 90.0)


def test_join_loss_with_overlap(spark):
    t = frames(spark, [order("full"), order("noitems"), order("nopay"), order("neither")],
               [customer(f"c-{o}", "u") for o in ("full", "noitems", "nopay", "neither")],
               [item("full", 1, 1.0), item("nopay", 1, 1.0)], [payment("full", 1.0), payment("noitems", 1.0)])
    assert quality.orphan_count(t.orders, t.items, "order_id").first().n_orphans == 2
    assert quality.orphan_count(t.orders, t.payments, "order_id").first().n_orphans == 2
    loss = checks.sales_join_loss(t).first()
    assert (loss.sem_mais_de_um, loss.perdidos, loss.mantidos) == (1, 3, 1)
    assert sorted(r.order_id for r in checks.lost_orders(t).collect()) == ["neither", "noitems", "nopay"]


def test_join_coverage_counts_duplicates(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    right = spark.createDataFrame([("a",), ("a",), ("a",), ("c",), (None,)], "k string")
    r = quality.join_coverage(left, right, "k").first()
    assert (r.left_rows, r.right_rows, r.joined_rows, r.left_unmatched, r.right_unmatched, r.all_equal) == (
        4, 5, 6, 2, 2, False)


def test_cast_audit_and_rounding_retype(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (2.7,), (3e9,)], "x double")
    audit = cast_audit(df, {"x": "int"}).first()
    assert (audit.n_lossy, audit.n_fail) == (3, 1)
    small = df.where(F.col("x") < 1e9)
    assert sorted(r.x for r in retype_columns(small, {"x": "int"}).collect()) == [2, 3, 4]
    with pytest.raises(Exception):
        retype_columns(df, {"x": "int"}).collect()


def test_bigint_to_double_loses_only_beyond_2_pow_53(spark):
    df = spark.createDataFrame([(2 ** 53,), (2 ** 53 + 1,), (-(2 ** 60) - 1,), (7,), (None,)], "x bigint")
    r = cast_audit(df, {"x": "double"}).first()
    assert (r.n_rows, r.n_null, r.n_fail, r.n_lossy) == (5, 1, 0, 2)


def test_key_mismatch_causes(spark):
    # Deliberately damaged keys, made up for the test.
    child = spark.createDataFrame([("abc ",), ("ABC",), ("ab",), (None,), ("zzz",), ("abc",)], "k string")
    parent = spark.createDataFrame([("abc",)], "k string")
    got = {r.cause: (r.n_rows, r.n_keys) for r in quality.key_mismatch_diagnosis(child, "k", parent, "k").collect()}
    assert got == {c: (1, 1) for c in ["null", "whitespace", "case", "truncation", "absent"]}


def test_duplicate_keys(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 1), (None, 3)], "k string, v int")
    r = quality.duplicate_keys(df, ["k"]).first()
    assert (r.row_count, r.distinct_rows, r.null_key_rows, r.distinct_keys, r.repeated_keys, r.conflicting_keys) == (
        5, 4, 1, 2, 1, 1)


@pytest.mark.parametrize("num,den,even,expected", [
    (201, 200, False, 1.01), (-201, 200, False, -1.01), (1, 8, False, 0.13), (1, 8, True, 0.12),
    (3, 8, True, 0.38), (2, 3, False, 0.67), (5, 0, False, None), (None, 3, False, None)])
def test_round_ratio(spark, num, den, even, expected):
    df = spark.createDataFrame([(num, den)], "a bigint, b bigint")
    assert df.select(round_ratio("a", "b", half_even=even).alias("r")).first().r == expected


def test_monthly_sales_keeps_the_fan_out(spark):
    t = frames(spark, [order("o1", bought="2018-02-03 10:00:00"), order("o2", bought=None)],
               [customer("c-o1", "u1"), customer("c-o2", "u2")],
               [item("o1", 1, 10.0), item("o2", 1, 1.0)],
               [payment("o1", 5.0), payment("o1", 5.0, seq=2), payment("o2", 1.0)])
    rows = [tuple(r) for r in order_plans.monthly_sales(fact(t)).collect()]
    assert rows == [("2018-02", 1, 20.0), (None, 1, 1.0)]


def test_reviews_keep_the_newest_version(spark):
    from basketry.plans.reviews import latest_versions
    base = {"review_id": "r1", "order_id": "o1", "created_at": ts("2018-01-01 00:00:00")}
    rows = [dict(base, review_score=3, updated_at=ts("2018-01-02 00:00:00")),
            dict(base, review_score=1, updated_at=ts("2018-01-05 00:00:00")),
            dict(base, review_score=5, updated_at=None),
            dict(base, review_score=1, updated_at=ts("2018-01-05 00:00:00")),
            dict(base, order_id=None, review_score=2, updated_at=None)]
    got = {(r.review_id, r.order_id): r.review_score for r in latest_versions(table(spark, "order_reviews", rows)).collect()}
    assert got == {("r1", "o1"): 1, ("r1", None): 2}


def test_whole_days_ignore_the_session_time_zone(spark):
    from basketry.functions import whole_days
    df = spark.createDataFrame([(ts("2018-11-04 00:00:00"), ts("2018-11-05 00:07:08")),
                                (ts("2018-02-17 23:30:00"), ts("2018-02-18 23:10:00"))],
                               "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        # A zone whose clocks skipped midnight on 2018-11-04 and repeated an hour on 2018-02-17.
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert [r[0] for r in df.select(whole_days("a", "b")).collect()] == [1, 0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_location_history_joins_spellings_and_keeps_returns(spark):
    bought = ["2018-01-01 08:00:00", "2018-01-01 09:00:00", "2018-01-03 08:00:00", "2018-01-04 08:00:00",
              "2018-01-04 08:00:00", "2018-01-05 08:00:00"]
    places = [("São  Paulo", "SP"), (" sao paulo ", "sp "), ("SAO PAULO", "SP"), ("recife", "PE"), ("recife", "PE"),
              ("são paulo", "SP")]
    t = frames(spark, [order(f"o{i}", bought=b) for i, b in enumerate(bought)] + [order("o9"), order("o8", bought=None)],
               [customer(f"c-o{i}", "u1", *p) for i, p in enumerate(places)]
               + [customer("c-o9", "u1", None, "SP"), customer("c-o8", "u1")])
    rows = customers.customer_location_history(t.orders, t.customers).orderBy("ordem").collect()
    assert [tuple(r) for r in rows] == [
        ("u1", 1, "sao paulo", "SP", ts(bought[0]), ts(bought[3]), 3),
        ("u1", 2, "recife", "PE", ts(bought[3]), ts(bought[5]), 2),
        ("u1", 3, "sao paulo", "SP", ts(bought[5]), None, 1)]
