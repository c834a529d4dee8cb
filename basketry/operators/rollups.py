"""Per-order rollups of items and payments.

Aggregating the item and payment tables to one row per order *before* they
meet the order headers keeps every join 1:1 on ``order_id``: the item-payment
fan-out of a four-way join never materialises, and the partial (map-side)
aggregate means an order with millions of rows still ships one row per task.
The aggregates are hash-partitioned on ``order_id``, so the joins that follow
reuse that partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions import cents, joined_distinct, sum_cents


def item_rollup(items: DataFrame) -> DataFrame:
    """One row per ``order_id`` value of the items (NULL is a group).

    ``item_rows`` all rows, ``item_ids`` non-NULL ``order_item_id``s,
    ``price_cents`` / ``freight_cents`` exact sums (NULL if every value is
    NULL), ``price_count`` non-NULL prices, ``line_total_cents`` the sum of
    price + freight over rows where both are known.
    """
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.count("order_item_id").alias("item_ids"),
        sum_cents("price").alias("price_cents"),
        sum_cents("freight_value").alias("freight_cents"),
        F.count("price").alias("price_count"),
        F.sum(cents("price") + cents("freight_value")).alias("line_total_cents"),
    )


def payment_rollup(payments: DataFrame, *more: Column) -> DataFrame:
    """One row per ``order_id`` of the payments.

    ``payment_rows`` all rows, ``paid_cents`` exact sum of ``payment_value``,
    ``paid_count`` its non-NULL values, ``payment_types`` sorted distinct
    types joined by ', ' (NULL if none), ``max_installments``, and any ``more``.
    """
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        sum_cents("payment_value").alias("paid_cents"),
        F.count("payment_value").alias("paid_count"),
        joined_distinct("payment_type").alias("payment_types"),
        F.max("payment_installments").alias("max_installments"),
        *more,
    )


def known_item_rollup(items: DataFrame, products: DataFrame) -> DataFrame:
    """One row per ``order_id`` over items whose product is in the catalog.

    ``item_ids`` non-NULL ``order_item_id``s, ``unique_products`` distinct
    products, ``categories`` distinct non-NULL categories (spellings
    distinct), ``price_cents`` / ``freight_cents`` exact sums.  Items are
    first reduced to one row per order and product; an order's categories are
    few, so they are gathered as a set instead of being shuffled once more.
    """
    per_product = items.where(F.col("product_id").isNotNull()).groupBy("order_id", "product_id").agg(
        F.count("order_item_id").alias("item_ids"),
        sum_cents("price").alias("price_cents"),
        sum_cents("freight_value").alias("freight_cents"),
    )
    return per_product.join(products.select("product_id", "product_category_name"), "product_id").groupBy("order_id").agg(
        F.sum("item_ids").alias("item_ids"),
        F.count(F.lit(1)).alias("unique_products"),
        F.size(F.collect_set("product_category_name")).cast("long").alias("categories"),
        F.sum("price_cents").alias("price_cents"),
        F.sum("freight_cents").alias("freight_cents"),
    )
