"""The published marts: how each is built, and which columns of the order tables it reads."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.staging import staged
from basketry.operators.rollups import item_rollup, known_item_rollup, payment_rollup
from basketry.plans import baskets, customers, orders, pricing
from basketry.sources.tables import RAW_SCHEMAS, OrderTables

_ITEM_TOTALS = {"order_items": {"order_id", "order_item_id", "price", "freight_value"}}
_KNOWN_ITEMS = {"order_items": {"order_id", "order_item_id", "product_id", "price", "freight_value"},
                "product_catalog": {"product_id", "product_category_name"}}
_PAYMENT_TOTALS = {"order_payments": {"order_id", "payment_type", "payment_installments", "payment_value"}}
_PERSON = {"order_customers": {"customer_id", "customer_unique_id"}}
_PLACE = {"order_customers": {"customer_id", "customer_unique_id", "customer_city", "customer_state"}}


def _headers(*columns: str) -> dict[str, set[str]]:
    return {"order_headers": {"order_id", *columns}}


_FACT = _headers(*RAW_SCHEMAS["order_headers"].names) | _PLACE | _ITEM_TOTALS | _PAYMENT_TOTALS

# Columns that each mart reads, directly or through the fact it is a report on; in the order in which marts are built.
READS: dict[str, dict[str, set[str]]] = {
    "order_fact": _FACT,
    "order_fact_exact": _FACT,
    "order_fact_left": _FACT,
    "item_outliers": {"order_items": set(RAW_SCHEMAS["order_items"].names)},
    "cart_patterns": _headers("customer_id", "status_pedido") | _PERSON | _KNOWN_ITEMS | _PAYMENT_TOTALS,
    "customer_cart_averages": _headers("customer_id") | _PERSON | _ITEM_TOTALS,
    "order_baskets": _headers("customer_id", "status_pedido", "data_compra") | _PERSON | _KNOWN_ITEMS | _PAYMENT_TOTALS,
    "freight_share": _ITEM_TOTALS,
    "category_revenue": _headers("status_pedido") | {"order_items": {"order_id", "product_id", "price"},
                                                     "product_catalog": {"product_id", "product_category_name"}},
    "product_price_distribution": {"order_items": {"product_id", "price"}},
    "orders_by_hour": _FACT,
    "delay_by_status": _FACT,
    "monthly_sales": _FACT,
    "repeat_customers": _headers("customer_id", "status_pedido", "data_compra") | _PLACE | _PAYMENT_TOTALS,
    "basket_size_distribution": _ITEM_TOTALS,
    "basket_size_summary": _ITEM_TOTALS,
}

# What each mart on orders needs of an order besides its customer: totals of its items, of those in the catalog, of its payments.
_PARTS = {"order_fact": ["items", "paid"], "order_fact_exact": ["items", "paid"], "order_fact_left": ["items", "paid"],
          "orders_by_hour": ["items", "paid"], "delay_by_status": ["items", "paid"], "monthly_sales": ["items", "paid"],
          "cart_patterns": ["known", "paid"], "order_baskets": ["known", "paid"], "customer_cart_averages": ["items"],
          "repeat_customers": ["paid"]}


def readers(columns: dict[str, Collection[str]]) -> list[str]:
    """Marts that read any of ``columns``, given by table."""
    return [mart for mart, reads in READS.items() if any(reads.get(table, set()) & set(names) for table, names in columns.items())]


def build(t: OrderTables, put: Callable[[str, DataFrame], DataFrame], names: Collection[str] = tuple(READS)) -> dict[str, DataFrame]:
    """Build the marts ``names``; ``put`` publishes one and returns the published copy.

    Orders meet their customer and the totals of their items and payments once,
    for all marts on them; the joined rows are kept in the shared folder.
    Reports on the sales fact read its published copy if it is among ``names``.
    """
    made: dict[str, DataFrame] = {}
    items = cache(lambda: staged(item_rollup(t.items), "item_totals", "zstd"))
    on_orders = [name for name in _PARTS if name in names]

    def columns(table: str, key: str) -> list[str]:
        return sorted(set().union(*(READS[name][table] for name in on_orders)) - {key})

    @cache
    def joined() -> DataFrame:
        person = t.customers.select("customer_id", F.struct(*columns("order_customers", "customer_id")).alias("person"))
        rows = t.orders.select("order_id", *columns("order_headers", "order_id")).join(person, "customer_id", "left")
        totals = {"items": items, "known": lambda: known_item_rollup(t.items, t.products), "paid": lambda: payment_rollup(t.payments)}
        for part, rollup in totals.items():
            if any(part in _PARTS[name] for name in on_orders):
                own = rollup()
                rows = rows.join(own.select("order_id", F.struct(*(c for c in own.columns if c != "order_id")).alias(part)), "order_id", "left")
        return staged(rows, "joined_orders", "zstd")

    def rows(name: str, how: str = "inner") -> DataFrame:
        """Orders with what the mart needs of them: those that have all of it, or every order."""
        parts = ["person", *_PARTS[name]]
        found = joined() if how == "left" else joined().dropna(subset=parts)
        return found.select(*(c for c in found.columns if c not in ("person", "items", "known", "paid")), *(f"{part}.*" for part in parts))

    def reported(name: str) -> DataFrame:
        return made["order_fact"] if "order_fact" in made else orders.fact_columns(rows(name), "fan_out")

    plans: dict[str, Callable[[], DataFrame]] = {
        "order_fact": lambda: orders.fact_columns(rows("order_fact"), "fan_out"),
        "order_fact_exact": lambda: orders.fact_columns(rows("order_fact_exact"), "exact"),
        "order_fact_left": lambda: orders.fact_columns(rows("order_fact_left", "left"), "fan_out"),
        "item_outliers": lambda: pricing.item_outliers(t.items),
        "cart_patterns": lambda: customers.cart_patterns_of(rows("cart_patterns")),
        "customer_cart_averages": lambda: customers.customer_cart_averages_of(rows("customer_cart_averages")),
        "order_baskets": lambda: baskets.order_baskets_of(rows("order_baskets")),
        "freight_share": lambda: baskets.freight_share_of(items()),
        "category_revenue": lambda: pricing.category_revenue(t.items, t.products, t.orders),
        "product_price_distribution": lambda: pricing.product_price_distribution(t.items),
        "orders_by_hour": lambda: orders.orders_by_hour(reported("orders_by_hour")),
        "delay_by_status": lambda: orders.delay_by_status(reported("delay_by_status")),
        "monthly_sales": lambda: orders.monthly_sales(reported("monthly_sales")),
        "repeat_customers": lambda: customers.repeat_customers_of(rows("repeat_customers")),
        "basket_size_distribution": lambda: baskets.basket_size_distribution_of(items()),
        "basket_size_summary": lambda: baskets.basket_size_summary_of(items()),
    }
    for name in READS:
        if name in names:
            made[name] = put(name, plans[name]())
    return made
