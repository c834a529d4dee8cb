"""Price and revenue marts: outliers, category revenue, price distributions, sellers, payment mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions import cents, from_cents, month_of, round_ratio, sum_cents
from basketry.functions.quantiles import approx_percentiles, exact_percentiles, exact_percentiles_of

# Reasons an item is an outlier, in the order they are tested.
PRICE_HIGH = "Preço Acima do Limite"
PRICE_LOW = "Preço Abaixo do Limite"
FREIGHT_HIGH = "Frete Acima do Limite"
FREIGHT_LOW = "Frete Abaixo do Limite"

ITEM_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
                "price", "freight_value"]


def _fences(q1: float | None, q3: float | None, k: float) -> tuple[float | None, float | None]:
    if q1 is None or q3 is None:
        return None, None
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def _outliers(items: DataFrame, price_q: list, freight_q: list, k: float) -> DataFrame:
    """Rows strictly outside the fences (given in cents), labelled with the first reason."""
    p_lo, p_hi = _fences(price_q[0], price_q[1], k)
    f_lo, f_hi = _fences(freight_q[0], freight_q[1], k)
    pc, fc = cents("price"), cents("freight_value")

    def lit(x):
        return F.lit(x).cast("double")

    reason = (F.when(pc > lit(p_hi), PRICE_HIGH).when(pc < lit(p_lo), PRICE_LOW)
              .when(fc > lit(f_hi), FREIGHT_HIGH).when(fc < lit(f_lo), FREIGHT_LOW))
    return (items.select(*[F.col(c).cast("double") if c == "order_item_id" else F.col(c)
                           for c in ITEM_COLUMNS])
            .withColumn("motivo_outlier", reason)
            .where(F.col("motivo_outlier").isNotNull())
            .withColumn("teto_preco", lit(None if p_hi is None else p_hi / 100))
            .withColumn("teto_frete", lit(None if f_hi is None else f_hi / 100)))


def item_outliers(items: DataFrame, k: float = 1.5) -> DataFrame:
    """Items whose price or freight lies strictly outside the interquartile fences.

    Quartiles are exact, linearly interpolated percentiles over all rows.
    They are computed on whole cents, so the fences Q1 - k*IQR and
    Q3 + k*IQR are exact and a value sitting on a fence is never flagged.
    """
    cents_df = items.select(cents("price").alias("p"), cents("freight_value").alias("f"))
    quartiles = exact_percentiles_of(cents_df, ["p", "f"], [0.25, 0.75])
    return _outliers(items, quartiles["p"], quartiles["f"], k)


def item_outliers_approx(items: DataFrame, k: float = 1.5, accuracy: int = 10_000) -> DataFrame:
    """As ``item_outliers``, with quartiles from mergeable sketches (rank error n / accuracy)."""
    cents_df = items.select(cents("price").alias("p"), cents("freight_value").alias("f"))
    price_q = approx_percentiles(cents_df, "p", [0.25, 0.75], accuracy)
    freight_q = approx_percentiles(cents_df, "f", [0.25, 0.75], accuracy)
    return _outliers(items, price_q, freight_q, k)


def price_quantiles_approx(items: DataFrame, probs: tuple[float, ...] = (0.25, 0.5, 0.75),
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and median of price and freight, one row per column and p."""
    cols = ["price", "freight_value"]
    agg = items.agg(*[F.percentile_approx(c, list(probs), accuracy).alias(c) for c in cols])
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("percentile"),
                     F.col(c)[i].cast("double").alias("value"))
            for c in cols for i, p in enumerate(probs)]
    return agg.select(F.inline(F.array(*rows)))


def _delivered_item_groups(items: DataFrame, orders: DataFrame, products: DataFrame,
                           with_month: bool = False) -> DataFrame:
    """Items of delivered orders, pre-aggregated per (order, product), with the product's category.

    The partial aggregate runs before any join, so an order or product
    holding a large share of the rows reaches the joins as one row per
    (order, product) pair instead of one row per item.
    """
    groups = items.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("_rows"), sum_cents("price").alias("_price"), F.count("price").alias("_n"))
    header_cols = ["order_id"] + (["data_compra"] if with_month else [])
    delivered = orders.where(F.col("status_pedido") == "delivered").select(*header_cols)
    catalog = products.select("product_id", "product_category_name")
    return groups.join(catalog, "product_id").join(delivered, "order_id")


def category_revenue(items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Per category over delivered orders: distinct orders, revenue and mean item price."""
    rows = _delivered_item_groups(items, orders, products)
    agg = rows.groupBy(F.col("product_category_name").alias("categoria_produto")).agg(
        F.count_distinct("order_id").alias("quantidade_vendas"),
        F.sum("_price").alias("_price"),
        F.sum("_n").alias("_n"))
    return (agg.select("categoria_produto", "quantidade_vendas",
                       from_cents("_price").alias("receita_total_produtos"),
                       round_ratio(F.col("_price"), F.col("_n") * 100).alias("preco_medio_produto"))
            .orderBy(F.desc_nulls_first("receita_total_produtos"), F.asc_nulls_first("categoria_produto")))


def category_monthly_revenue(items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Per purchase month and category over delivered orders: orders, item rows, revenue."""
    rows = _delivered_item_groups(items, orders, products, with_month=True)
    return (rows.groupBy(month_of("data_compra").alias("ano_mes"),
                         F.col("product_category_name").alias("categoria_produto"))
            .agg(F.count_distinct("order_id").alias("quantidade_vendas"),
                 F.sum("_rows").alias("itens"),
                 from_cents(F.sum("_price")).alias("receita_total_produtos"))
            .orderBy(F.asc_nulls_last("ano_mes"), F.desc_nulls_first("receita_total_produtos")))


def product_mean_prices(items: DataFrame) -> DataFrame:
    """Mean non-NULL price per ``product_id`` value; products without a price are left out."""
    return (items.groupBy("product_id")
            .agg(sum_cents("price").alias("_c"), F.count("price").alias("_n"))
            .where(F.col("_n") > 0)
            .select("product_id", (F.col("_c").cast("double") / (F.col("_n") * F.lit(100.0))).alias("mean_price")))


def _price_distribution(items: DataFrame, exact: bool) -> DataFrame:
    means = product_mean_prices(items).persist()
    try:
        pick = exact_percentiles if exact else approx_percentiles
        median, q1, q3 = pick(means, "mean_price", [0.5, 0.25, 0.75])
        row = means.agg(F.avg("mean_price").alias("media"), F.min("mean_price").alias("minimo"),
                        F.max("mean_price").alias("maximo")).first()
    finally:
        means.unpersist()
    spark = items.sparkSession
    values = [row["media"], median, q1, q3, row["minimo"], row["maximo"]]
    schema = "media double, mediana double, q1 double, q3 double, minimo double, maximo double"
    return spark.createDataFrame([tuple(None if v is None else float(v) for v in values)], schema)


def product_price_distribution(items: DataFrame) -> DataFrame:
    """Mean, exact median and quartiles, minimum and maximum of per-product mean prices."""
    return _price_distribution(items, exact=True)


def product_price_distribution_approx(items: DataFrame) -> DataFrame:
    """As ``product_price_distribution`` with sketch-based median and quartiles."""
    return _price_distribution(items, exact=False)


def _seller_order_groups(items: DataFrame) -> DataFrame:
    """Items with a seller, pre-aggregated per (order, seller) before meeting the orders."""
    return (items.where(F.col("seller_id").isNotNull()).groupBy("order_id", "seller_id")
            .agg(F.count(F.lit(1)).alias("_rows"), sum_cents("price").alias("_price")))


def top_sellers_by_revenue(items: DataFrame, orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the highest product revenue over delivered orders.

    Each task keeps only its best ``n`` candidates before they are merged, so
    ranking never gathers all sellers in one place.
    """
    delivered = orders.where(F.col("status_pedido") == "delivered").select("order_id")
    per_seller = (_seller_order_groups(items).join(delivered, "order_id")
                  .groupBy("seller_id")
                  .agg(from_cents(F.coalesce(F.sum("_price"), F.lit(0))).alias("receita"),
                       F.sum("_rows").alias("itens"),
                       F.count(F.lit(1)).alias("pedidos")))
    ranking = [F.desc("receita"), F.asc("seller_id")]
    top = per_seller.orderBy(*ranking).limit(n)
    return (top.select(F.row_number().over(Window.orderBy(*ranking)).cast("int").alias("posicao"),
                       "seller_id", "receita", "itens", "pedidos")
            .orderBy("posicao"))


def seller_buyers_approx(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per seller over delivered orders: exact item rows and approximate distinct buyers.

    The sketches stay small for sellers with few buyers; their standard error is below 2%.
    """
    delivered = orders.where(F.col("status_pedido") == "delivered").select("order_id", "customer_id")
    rows = (_seller_order_groups(items).join(delivered, "order_id")
            .join(customers.select("customer_id", "customer_unique_id"), "customer_id"))
    return rows.groupBy("seller_id").agg(
        F.sum("_rows").alias("itens"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", 12)).alias("clientes_aprox"))


def seller_dispatch_performance(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: items handed to the carrier, and how many after the seller's shipping deadline.

    Only items of orders with a known hand-over time and a known deadline
    count.  Items are pre-aggregated per (order, seller, deadline) before
    meeting the orders, so a hot seller or order is reduced map-side.
    """
    groups = (items.where(F.col("seller_id").isNotNull() & F.col("shipping_limit_date").isNotNull())
              .groupBy("order_id", "seller_id", "shipping_limit_date").agg(F.count(F.lit(1)).alias("_rows")))
    shipped = orders.where(F.col("data_envio_transportadora").isNotNull()).select("order_id", "data_envio_transportadora")
    late = F.col("data_envio_transportadora") > F.col("shipping_limit_date")
    per_seller = (groups.join(shipped, "order_id").groupBy("seller_id")
                  .agg(F.sum("_rows").alias("itens_enviados"),
                       F.count_distinct("order_id").alias("pedidos"),
                       F.coalesce(F.sum(F.when(late, F.col("_rows"))), F.lit(0)).alias("itens_enviados_com_atraso")))
    return per_seller.withColumn(
        "percentual_atraso_envio",
        round_ratio(F.col("itens_enviados_com_atraso") * 100, F.col("itens_enviados")))


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Per payment type: payment rows, orders, total and mean amount, mean instalments."""
    agg = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("pagamentos"),
        F.count_distinct("order_id").alias("pedidos"),
        sum_cents("payment_value").alias("_c"),
        F.count("payment_value").alias("_n"),
        F.sum("payment_installments").alias("_inst"),
        F.count("payment_installments").alias("_ninst"))
    return agg.select(
        "payment_type", "pagamentos", "pedidos",
        from_cents("_c").alias("valor_total"),
        F.try_divide(F.col("_c").cast("double"), F.col("_n") * F.lit(100.0)).alias("valor_medio"),
        F.try_divide(F.col("_inst").cast("double"), F.col("_ninst")).alias("media_parcelas"))
