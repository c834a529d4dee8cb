"""Per-person marts.  A person is ``customer_unique_id``; ``customer_id`` names one order's customer.

Every job first rolls items and payments up to one row per order, then
groups orders by person.  Partial aggregation keeps a person with a huge
number of orders from piling rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions import round_ratio, whole_days
from basketry.operators.rollups import item_rollup, known_item_rollup, payment_rollup

UNIT_CART = "1. Carrinho Unitário (1 Item)"
MULTI_CART = "2. Carrinho Múltiplo (2 a 3 Itens)"
BULK_CART = "3. Carrinho Volumoso (+3 Itens)"

EXCLUDED_STATUSES = ["canceled", "unavailable"]

TIER_VIP = "VIP"
TIER_FREQUENT = "Recorrente frequente"
TIER_RETURNED = "Retornou uma vez"


def cart_patterns(orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame,
                  products: DataFrame) -> DataFrame:
    """Per person over orders not canceled or unavailable: orders, items, categories, mean cart, ticket, class.

    Items count only if their product is in the catalog.  Categories are
    counted per order and then added up, so a category bought in two orders
    counts twice.  The ticket (payments per order) rounds ties to even; the
    mean cart size rounds ties away from zero; the class uses the unrounded mean.
    """
    return cart_patterns_of(_with_persons(orders.select("order_id", "customer_id", "status_pedido"), customers,
                                          known_item_rollup(items, products), payment_rollup(payments)))


def _with_persons(orders: DataFrame, customers: DataFrame, *rollups: DataFrame, place: tuple[str, ...] = ()) -> DataFrame:
    """Orders that have a customer and a row in each of ``rollups``, joined with them."""
    for rollup in rollups:
        orders = orders.join(rollup, "order_id")
    return orders.join(customers.select("customer_id", "customer_unique_id", *place), "customer_id")


def cart_patterns_of(joined: DataFrame) -> DataFrame:
    """``cart_patterns`` from orders joined with their customer, known-product item rollup and payment rollup."""
    person = (joined.where(F.col("status_pedido").isNotNull() & ~F.col("status_pedido").isin(EXCLUDED_STATUSES))
              .groupBy("customer_unique_id")
              .agg(F.count(F.lit(1)).alias("total_pedidos"),
                   F.sum("item_ids").alias("total_itens_comprados"),
                   F.sum("categories").alias("total_categorias_exploradas"),
                   F.sum("paid_cents").alias("_paid")))
    items_n, orders_n = F.col("total_itens_comprados"), F.col("total_pedidos")
    return person.select(
        "customer_unique_id", "total_pedidos", "total_itens_comprados", "total_categorias_exploradas",
        round_ratio(items_n, orders_n).alias("media_itens_por_pedido"),
        round_ratio(F.col("_paid"), orders_n * 100, half_even=True).alias("ticket_medio_cliente"),
        F.when(items_n == orders_n, UNIT_CART)
        .when((items_n > orders_n) & (items_n <= orders_n * 3), MULTI_CART)
        .otherwise(BULK_CART).alias("padrao_comportamental_carrinho"))


def customer_cart_averages(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Per person over all statuses: orders, item rows, mean items and mean item value per order."""
    return customer_cart_averages_of(_with_persons(orders.select("order_id", "customer_id"), customers, item_rollup(items)))


def customer_cart_averages_of(joined: DataFrame) -> DataFrame:
    """``customer_cart_averages`` from orders joined with their customer and item rollup."""
    person = (joined.groupBy("customer_unique_id")
              .agg(F.count(F.lit(1)).alias("total_pedidos"), F.sum("item_ids").alias("total_itens"),
                   F.sum("price_cents").alias("_price")))
    return person.select(
        "customer_unique_id", "total_pedidos", "total_itens",
        round_ratio("total_itens", "total_pedidos").alias("media_itens_por_pedido"),
        round_ratio(F.col("_price"), F.col("total_pedidos") * 100).alias("ticket_medio"))


def repeat_customers(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Repeat buyers of delivered orders per person, city and state.

    The mean ticket is per payment row, not per order.  Someone recorded in
    two cities is split into two groups and each must have two orders.
    """
    return repeat_customers_of(_with_persons(orders.select("order_id", "customer_id", "status_pedido", "data_compra"), customers,
                                             payment_rollup(payments), place=("customer_city", "customer_state")))


def repeat_customers_of(joined: DataFrame) -> DataFrame:
    """``repeat_customers`` from orders joined with their customer and payment rollup."""
    groups = (joined.where(F.col("status_pedido") == "delivered")
              .groupBy("customer_unique_id", "customer_city", "customer_state")
              .agg(F.count(F.lit(1)).alias("_orders"), F.sum("paid_cents").alias("_paid"),
                   F.sum("paid_count").alias("_n"), F.min("data_compra").alias("_first"),
                   F.max("data_compra").alias("_last"))
              .where(F.col("_orders") > 1))
    orders_n = F.col("_orders")
    return (groups.select(
        "customer_unique_id", "customer_city", "customer_state",
        orders_n.cast("int").alias("total_pedidos"),
        round_ratio(F.col("_paid"), F.lit(100)).alias("gasto_total"),
        round_ratio(F.col("_paid"), F.col("_n") * 100).alias("ticket_medio"),
        F.to_date("_first").alias("primeira_compra"),
        F.to_date("_last").alias("ultima_compra"),
        whole_days("_first", "_last").alias("dias_como_cliente"),
        F.when(orders_n >= 5, TIER_VIP).when(orders_n >= 3, TIER_FREQUENT)
        .otherwise(TIER_RETURNED).alias("classificacao"))
        .orderBy(F.desc("total_pedidos"), F.desc_nulls_first("gasto_total"),
                 F.asc_nulls_first("customer_unique_id"), F.asc_nulls_first("customer_city"),
                 F.asc_nulls_first("customer_state")))


def multi_city_customers(customers: DataFrame) -> DataFrame:
    """Persons recorded under two or more (city, state) pairs, exactly as stored."""
    places = (customers.where(F.col("customer_unique_id").isNotNull())
              .groupBy("customer_unique_id", "customer_city", "customer_state")
              .agg(F.count(F.lit(1)).alias("_rows")))
    return (places.groupBy("customer_unique_id")
            .agg(F.count(F.lit(1)).alias("n_locais"), F.sum("_rows").alias("n_registros"))
            .where(F.col("n_locais") >= 2)
            .orderBy(F.desc("n_locais"), F.asc("customer_unique_id")))


def _month_index(c: F.Column) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def purchase_cohorts(fact: DataFrame) -> DataFrame:
    """Monthly first-purchase cohorts and how many of each buy again in each later month."""
    bought = (fact.where(F.col("id_unico_cliente").isNotNull() & F.col("data_compra").isNotNull())
              .select(F.col("id_unico_cliente").alias("person"), _month_index(F.col("data_compra")).alias("m"))
              .distinct())
    first = bought.groupBy("person").agg(F.min("m").alias("m0"))
    active = (bought.join(first, "person")
              .groupBy("m0", (F.col("m") - F.col("m0")).cast("int").alias("meses_desde_primeira"))
              .agg(F.count(F.lit(1)).alias("clientes_ativos")))
    sizes = first.groupBy("m0").agg(F.count(F.lit(1)).alias("clientes_coorte"))
    cohort = F.format_string("%04d-%02d", F.floor((F.col("m0") - 1) / 12).cast("int"),
                             (((F.col("m0") - 1) % 12) + 1).cast("int"))
    return (active.join(sizes, "m0")
            .select(cohort.alias("coorte"), "meses_desde_primeira", "clientes_ativos", "clientes_coorte",
                    round_ratio(F.col("clientes_ativos") * 100, F.col("clientes_coorte")).alias("percentual_retencao"))
            .orderBy("coorte", "meses_desde_primeira"))


def customer_profile(rfm: DataFrame, carts: DataFrame, averages: DataFrame) -> DataFrame:
    """One row per person present in any of the RFM, cart-pattern and cart-average tables."""
    key = "customer_unique_id"
    a = rfm.select(F.col(key).alias("_k1"), "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")
    b = carts.select(F.col(key).alias("_k2"), "padrao_comportamental_carrinho", "ticket_medio_cliente")
    c = averages.select(F.col(key).alias("_k3"), "total_itens", "ticket_medio")
    ab = a.join(b, a["_k1"].eqNullSafe(b["_k2"]), "full").withColumn("_k12", F.coalesce("_k1", "_k2"))
    abc = ab.join(c, ab["_k12"].eqNullSafe(c["_k3"]), "full")
    return abc.select(F.coalesce("_k12", "_k3").alias(key), "recency_days", "frequency", "monetary",
                      "r_score", "f_score", "m_score", "padrao_comportamental_carrinho",
                      "ticket_medio_cliente", "total_itens", "ticket_medio")


def _stays(rows: DataFrame, within: list[str]) -> DataFrame:
    """Join consecutive rows of one place, in order of purchase, inside each group of ``within``."""
    in_order = Window.partitionBy(*within).orderBy("first.data_compra", "first.order_id", "cidade", "uf")
    place = F.struct("cidade", "uf")
    moved = F.coalesce((F.lag(place).over(in_order) != place).cast("int"), F.lit(1))
    return (rows.withColumn("_moved", moved).withColumn("ordem", F.sum("_moved").over(in_order).cast("int"))
            .groupBy(*within, "ordem", "cidade", "uf").agg(F.min("first").alias("first"), F.sum("pedidos").alias("pedidos")))


def customer_location_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Where each person lived over time: one row per stay, with its orders.

    Case, spacing and accents of a city never make a move; a return to an
    earlier place is a new stay.  Orders are joined into stays per day first,
    so a person with very many orders doesn't bring them all to one task.
    """
    city = F.trim(F.regexp_replace(F.lower("customer_city"), r"\s+", " "))
    placed = (orders.join(customers, "customer_id")
              .select("customer_unique_id", F.to_date("data_compra").alias("_day"),
                      F.struct("data_compra", "order_id").alias("first"),
                      F.translate(city, "áàâãéêíóôõúüç", "aaaaeeiooouuc").alias("cidade"),
                      F.upper(F.regexp_replace("customer_state", r"^\s+|\s+$", "")).alias("uf"), F.lit(1).alias("pedidos"))
              .where("customer_unique_id IS NOT NULL AND first.data_compra IS NOT NULL AND cidade IS NOT NULL AND uf IS NOT NULL"))
    stays = _stays(_stays(placed, ["customer_unique_id", "_day"]), ["customer_unique_id"])
    following = Window.partitionBy("customer_unique_id").orderBy("ordem")
    return stays.select("customer_unique_id", "ordem", "cidade", "uf", F.col("first.data_compra").alias("desde"),
                        F.lead("first.data_compra").over(following).alias("ate"), "pedidos")
