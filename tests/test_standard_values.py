"""One spelling per stored value: hand-made misspellings, and the copies the job writes."""

from builders import order, payment, product, table

from basketry import jobs
from basketry.operators.publish import read_published
from basketry.plans.checks import by_name
from basketry.plans.standard_values import COLUMNS, find_changes, standardised
from basketry.sources.tables import OrderTables, with_tables


def test_values_take_one_spelling_and_keep_it(spark):
    # Misspellings made up for the test.
    cities = ["São  Paulo", "são paulo", "sao paulo", "SAO PAULO\n", "são paulo", "belém", "belem", " \t", None, "lugar só"]
    people = [{"customer_id": str(i), "customer_city": c, "customer_state": " sp", "customer_zip_code_prefix": z}
              for i, (c, z) in enumerate(zip(cities, ["1234", " 1234 ", "01234", "123", "١٢٣٤", "", None, "12345", "12a4", "1 34"]))]
    t = OrderTables(
        orders=table(spark, "order_headers", [order("o1", status="Delivered "), order("o2"), order("o3", status=None)]),
        customers=table(spark, "order_customers", people), items=table(spark, "order_items", []),
        payments=table(spark, "order_payments", [payment("o1", 1, kind="\x0bBoleto"), payment("o1", 1, kind="\x0bBoleto")]),
        products=table(spark, "product_catalog", [product("p", "Casa"), product("q", "")]), reviews=table(spark, "order_reviews", []))
    changes = find_changes(t)
    assert {(r.column_name, r.valor_original): (r.valor_padrao, r.n_rows) for r in changes.collect()} == {
        ("status_pedido", "Delivered "): ("delivered", 1), ("payment_type", "\x0bBoleto"): ("boleto", 2),
        ("product_category_name", "Casa"): ("casa", 1), ("product_category_name", ""): (None, 1), ("customer_state", " sp"): ("SP", 10),
        ("customer_city", "São  Paulo"): ("são paulo", 1), ("customer_city", "sao paulo"): ("são paulo", 1),
        ("customer_city", "SAO PAULO\n"): ("são paulo", 1), ("customer_city", "belém"): ("belem", 1), ("customer_city", " \t"): (None, 1),
        ("customer_zip_code_prefix", "1234"): ("01234", 1), ("customer_zip_code_prefix", " 1234 "): ("01234", 1),
        ("customer_zip_code_prefix", ""): (None, 1)}
    copies = standardised(t, changes)
    assert find_changes(with_tables(t, copies)).count() == 0
    for name, copy in copies.items():
        assert copy.schema == by_name(t)[name].schema and copy.count() == by_name(t)[name].count()
    assert {r.customer_id: r.customer_city for r in copies["order_customers"].collect()} == dict(zip(
        map(str, range(10)), ["são paulo"] * 5 + ["belem"] * 2 + [None, None, "lugar só"]))


def test_job_writes_copies_and_marts_regain_mistyped_orders(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    source = by_name(jobs.read_tables(spark, folder))
    jobs.run_silver_standardisation(spark, folder)
    for name in COLUMNS:
        assert read_published(spark, jobs.standard_root(spark, folder), name).count() == source[name].count()
    fact = read_published(spark, jobs.gold_root(spark, folder), "order_fact_exact")
    assert fact.where("status_pedido = 'delivered'").count() > jobs.run_order_fact_exact(spark, folder).where(
        "status_pedido = 'delivered'").count()
