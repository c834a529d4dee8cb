"""Batch entry points: one function per job, taking (spark, tables_dir).

``tables_dir`` holds one Parquet dataset per input table (``order_headers``,
``order_customers``, ``order_items``, ``order_payments``,
``product_catalog``, ``order_reviews``).  Jobs that publish write below the
shared folder named by ``spark.checkpoint.dir`` (see ``basketry.session``),
in ``basketry/gold``; each returns its result as a DataFrame.

Run one from the command line with
``python -m basketry.jobs NAME TABLES_DIR [--show N] [--shared DIR] [--master URL]``.
"""

from __future__ import annotations

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import type_policy
from basketry.operators.publish import (commit, publish, publish_and_read, published_path, published_paths, read_published,
                                        register_views, withdraw)
from basketry.plans import baskets, checks, customers, marts, pricing, repairs, retention, return_model, reviews, segments, standard_values
from basketry.plans import orders as order_plans
from basketry.session import build_session, shared_dir
from basketry.sources import ingest, read_tables
from basketry.sources.tables import TYPE_POLICY, OrderTables, with_tables
from basketry.streaming import jobs as stream_jobs


def dataset_tag(tables_dir: str) -> str:
    """Short, stable name for an input folder, so outputs of different datasets never mix."""
    base = tables_dir.rstrip("/").rsplit("/", 1)[-1] or "root"
    return f"{base}-{hashlib.sha1(tables_dir.rstrip('/').encode()).hexdigest()[:10]}"


def gold_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the published (gold) tables built from ``tables_dir``."""
    return f"{shared_dir(spark)}/basketry/gold/{dataset_tag(tables_dir)}"


def work_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder for intermediate tables and streaming progress of jobs over ``tables_dir``."""
    return f"{shared_dir(spark)}/basketry/work/{dataset_tag(tables_dir)}"


def repaired_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the copies of the tables in ``tables_dir`` with repaired keys."""
    return f"{shared_dir(spark)}/basketry/repaired/{dataset_tag(tables_dir)}"


def _fact(spark: SparkSession, tables_dir: str, totals: str = "fan_out", how: str = "inner") -> DataFrame:
    t = read_tables(spark, tables_dir)
    return order_plans.order_fact(t.orders, t.customers, t.items, t.payments, totals=totals, how=how)


# --- the sales fact and its reports -------------------------------------------------

def run_order_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales fact with the original view's fan-out totals, published as ``order_fact``."""
    return publish_and_read(_fact(spark, tables_dir), gold_root(spark, tables_dir), "order_fact")


def run_order_fact_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales fact with true totals, published as ``order_fact_exact``."""
    return publish_and_read(_fact(spark, tables_dir, totals="exact"), gold_root(spark, tables_dir), "order_fact_exact")


def run_order_fact_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales fact keeping every order (left joins), published as ``order_fact_left``."""
    return publish_and_read(_fact(spark, tables_dir, how="left"), gold_root(spark, tables_dir), "order_fact_left")


def run_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and estimated revenue per month, published as ``monthly_sales``, in month order."""
    report = order_plans.monthly_sales(_fact(spark, tables_dir))
    return publish_and_read(report, gold_root(spark, tables_dir), "monthly_sales").orderBy(F.asc_nulls_last("ano_mes"))


def run_orders_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per purchase hour and customer state over the sales fact, most frequent first."""
    return order_plans.orders_by_hour(_fact(spark, tables_dir))


def run_delay_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per status and delivery outcome over the sales fact."""
    return order_plans.delay_by_status(_fact(spark, tables_dir))


def run_dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of headline figures over the exact-total sales fact."""
    return order_plans.dashboard_kpis(_fact(spark, tables_dir, totals="exact"))


def run_state_delivery_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery performance per customer state over the exact-total sales fact."""
    return order_plans.state_delivery_performance(_fact(spark, tables_dir, totals="exact"))


def run_payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose amount paid differs from items plus freight, with the difference."""
    return order_plans.payment_reconciliation(_fact(spark, tables_dir, totals="exact"))


def run_monthly_buyers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct buyers per purchase month."""
    return order_plans.monthly_buyers_approx(_fact(spark, tables_dir, totals="exact"))


# --- baskets, prices and categories ------------------------------------------------

def run_item_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items outside the exact interquartile fences of price or freight."""
    return pricing.item_outliers(read_tables(spark, tables_dir).items)


def run_item_outliers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items outside interquartile fences built from approximate quartiles."""
    return pricing.item_outliers_approx(read_tables(spark, tables_dir).items)


def run_price_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and median of price and freight."""
    return pricing.price_quantiles_approx(read_tables(spark, tables_dir).items)


def run_order_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-order basket totals over items of known products, without fan-out."""
    t = read_tables(spark, tables_dir)
    return baskets.order_baskets(t.orders, t.customers, t.items, t.payments, t.products)


def run_product_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bought together in one order, with the strength of each pair."""
    return baskets.product_affinity(read_tables(spark, tables_dir).items)


def run_freight_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freight as a share of each order's total, highest first."""
    return baskets.freight_share(read_tables(spark, tables_dir).items)


def run_basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of item rows per order with shares."""
    return baskets.basket_size_distribution(read_tables(spark, tables_dir).items)


def run_basket_size_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of basket-size statistics."""
    return baskets.basket_size_summary(read_tables(spark, tables_dir).items)


def run_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per product category over delivered orders, highest first."""
    t = read_tables(spark, tables_dir)
    return pricing.category_revenue(t.items, t.products, t.orders)


def run_category_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per purchase month and category over delivered orders."""
    t = read_tables(spark, tables_dir)
    return pricing.category_monthly_revenue(t.items, t.products, t.orders)


def run_product_price_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distribution of per-product mean prices."""
    return pricing.product_price_distribution(read_tables(spark, tables_dir).items)


def run_product_price_distribution_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of per-product mean prices with approximate quartiles."""
    return pricing.product_price_distribution_approx(read_tables(spark, tables_dir).items)


def run_top_sellers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten sellers with the most product revenue over delivered orders."""
    t = read_tables(spark, tables_dir)
    return pricing.top_sellers_by_revenue(t.items, t.orders)


def run_seller_buyers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller over delivered orders: item rows and approximate distinct buyers."""
    t = read_tables(spark, tables_dir)
    return pricing.seller_buyers_approx(t.items, t.orders, t.customers)


def run_seller_dispatch_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller: items handed to the carrier and how many missed the deadline."""
    t = read_tables(spark, tables_dir)
    return pricing.seller_dispatch_performance(t.items, t.orders)


def run_payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment rows, orders and amounts per payment type."""
    return pricing.payment_method_mix(read_tables(spark, tables_dir).payments)


# --- persons ----------------------------------------------------------------------

def run_cart_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-person cart behaviour over orders not canceled or unavailable."""
    t = read_tables(spark, tables_dir)
    return customers.cart_patterns(t.orders, t.customers, t.items, t.payments, t.products)


def run_customer_cart_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-person mean items and mean item value per order."""
    t = read_tables(spark, tables_dir)
    return customers.customer_cart_averages(t.orders, t.customers, t.items)


def run_repeat_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat buyers of delivered orders per person, city and state."""
    t = read_tables(spark, tables_dir)
    return customers.repeat_customers(t.orders, t.customers, t.payments)


def run_multi_city_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons recorded under more than one (city, state)."""
    return customers.multi_city_customers(read_tables(spark, tables_dir).customers)


def run_purchase_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly first-purchase cohorts and their later buying months."""
    return customers.purchase_cohorts(_fact(spark, tables_dir, totals="exact"))


def run_customer_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person: last purchase and whole days since it."""
    return segments.customer_recency(_fact(spark, tables_dir, totals="exact"))


def run_revenue_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the amount paid from the top 20% of buyers and from the rest."""
    return segments.revenue_concentration(_fact(spark, tables_dir, totals="exact"))


def _rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.rfm_features(_fact(spark, tables_dir, totals="exact"))


def run_rfm_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM features and 1-5 quintile scores per person over delivered orders."""
    return _rfm(spark, tables_dir)


def run_vip_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High spenders whose recency score shows they may be leaving."""
    return segments.vip_at_risk(_rfm(spark, tables_dir))


def run_customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person: RFM scores, cart pattern and cart averages combined."""
    t = read_tables(spark, tables_dir)
    return customers.customer_profile(
        _rfm(spark, tables_dir),
        customers.cart_patterns(t.orders, t.customers, t.items, t.payments, t.products),
        customers.customer_cart_averages(t.orders, t.customers, t.items))


def run_customer_segments(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 1) -> DataFrame:
    """K-Means segments per person; publishes the scaling and centers for scoring."""
    rfm = _rfm(spark, tables_dir).checkpoint(eager=True)
    assigned, scale, centers = segments.customer_segments(rfm, k, seed)
    _save_segment_model(spark, tables_dir, scale, centers)
    return assigned


def run_customer_segments_summary(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 1) -> DataFrame:
    """Persons, mean RFM values and at-risk share per K-Means segment."""
    rfm = _rfm(spark, tables_dir).checkpoint(eager=True)
    assigned, _, _ = segments.customer_segments(rfm, k, seed)
    return segments.segment_summary(rfm, assigned)


def run_silhouette_by_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of the segmentation for k = 2..6."""
    return segments.silhouette_by_k(_rfm(spark, tables_dir).checkpoint(eager=True))


_MODEL_SCHEMA = ("segment int, c_recency double, c_frequency double, c_monetary double, "
                 "mean_recency double, std_recency double, mean_frequency double, std_frequency double, "
                 "mean_monetary double, std_monetary double")


def _save_segment_model(spark: SparkSession, tables_dir: str, scale, centers) -> None:
    """Publish the scaling and centers as table ``segment_model``."""
    rows = [(j, *map(float, c), *[float(v) for f in segments.FEATURES for v in scale[f]])
            for j, c in enumerate(centers)]
    publish(spark.createDataFrame(rows, _MODEL_SCHEMA), gold_root(spark, tables_dir), "segment_model")


def _load_segment_model(spark: SparkSession, tables_dir: str):
    rows = read_published(spark, gold_root(spark, tables_dir), "segment_model").orderBy("segment").collect()
    scale = {f: (0.0, 0.0) if not rows else (rows[0][f"mean_{f.split('_')[0]}"], rows[0][f"std_{f.split('_')[0]}"])
             for f in segments.FEATURES}
    centers = [[r["c_recency"], r["c_frequency"], r["c_monetary"]] for r in rows]
    return scale, centers


def run_churn_segmentation(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 1) -> DataFrame:
    """RFM features, K-Means segments and the at-risk list with segments, each published."""
    gold = gold_root(spark, tables_dir)
    fact = publish_and_read(_fact(spark, tables_dir, totals="exact"), gold, "order_fact_exact")
    rfm = publish_and_read(segments.rfm_features(fact), gold, "rfm_features")
    assigned, scale, centers = segments.customer_segments(rfm, k, seed)
    _save_segment_model(spark, tables_dir, scale, centers)
    seg = publish_and_read(assigned, gold, "customer_segments")
    risk = publish_and_read(segments.vip_at_risk(rfm, seg), gold, "churn_at_risk")
    return risk.orderBy(F.desc("monetary"), F.asc("customer_unique_id"))


def run_churn_backtest(spark: SparkSession, tables_dir: str, days: int = 180) -> DataFrame:
    """Share of persons who bought again, by the score they had ``days`` earlier."""
    return segments.churn_backtest(_fact(spark, tables_dir, totals="exact"), days)


def run_churn_model(spark: SparkSession, tables_dir: str, days: int = 180, seed: int = 1) -> DataFrame:
    """Chance that each person buys again, tested on persons the model has not seen.

    Publishes the model as ``return_model`` and, from it, every current
    person's chance of buying within the next ``days`` as ``return_probability``.
    """
    gold = gold_root(spark, tables_dir)
    bought = return_model.purchases(_fact(spark, tables_dir, totals="exact")).checkpoint(eager=True)
    latest = bought.agg(F.max("data_compra").alias("m")).first()["m"]
    past = return_model.past_returns(bought, latest, days, seed).checkpoint(eager=True)
    weights = return_model.fit(past.where(F.col("conjunto") == "treino"))
    saved = publish_and_read(spark.createDataFrame(list(weights.items()), "feature string, weight double"), gold, "return_model")
    chance = return_model.probability({row["feature"]: row["weight"] for row in saved.collect()}).alias("probabilidade")
    publish(return_model.features(bought, latest).select("customer_unique_id", chance), gold, "return_probability")
    return past.select("customer_unique_id", "conjunto", "retornou", chance)


def run_first_order_retention(spark: SparkSession, tables_dir: str, days: int = 180) -> DataFrame:
    """Share of persons who buy again, by delivery outcome and review score of their first order."""
    return retention.first_order_retention(_fact(spark, tables_dir, totals="exact"), read_tables(spark, tables_dir).reviews, days)


def run_risk_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons who moved into churn risk, were won back or stayed, month by month."""
    return retention.risk_movements(_fact(spark, tables_dir, totals="exact"))


def run_winback_recommendations(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Products to offer each valuable person at risk of churn."""
    t = read_tables(spark, tables_dir)
    return retention.winback_recommendations(segments.vip_at_risk(_rfm(spark, tables_dir)), t.orders, t.customers, t.items, t.products,
                                             baskets.product_affinity(t.items), top)


def run_customer_location_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each person lived over time, city spellings unified."""
    t = read_tables(spark, tables_dir)
    return customers.customer_location_history(t.orders, t.customers)


def run_segment_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments of current persons from the saved model (fitted once if none is saved yet)."""
    if published_path(spark, gold_root(spark, tables_dir), "segment_model") is None:
        run_customer_segments(spark, tables_dir)
    scale, centers = _load_segment_model(spark, tables_dir)
    return segments.score_segments(_rfm(spark, tables_dir), scale, centers)


# --- reviews ----------------------------------------------------------------------

def run_review_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the review rows into the current-review table (latest version per review and order)."""
    table = reviews.reviews_table(spark, f"{gold_root(spark, tables_dir)}/current")
    table.merge(read_tables(spark, tables_dir).reviews, reviews.latest_versions, table.next_version())
    return table.read()


def run_review_delay_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review scores by delivery outcome over current reviews."""
    t = read_tables(spark, tables_dir)
    return reviews.review_delay_impact(t.reviews, _fact(spark, tables_dir))


def run_review_text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of current reviews with a written message, and its mean length, per delivery outcome."""
    t = read_tables(spark, tables_dir)
    return reviews.review_text_quality(t.reviews, _fact(spark, tables_dir))


# --- quality and migration --------------------------------------------------------

def run_join_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of both sides and of the inner join for every join the marts use."""
    return checks.join_coverage(read_tables(spark, tables_dir))


def run_sales_join_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row explaining the orders the sales fact loses."""
    return checks.sales_join_loss(read_tables(spark, tables_dir))


def run_lost_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order the sales fact drops, with what it lacks."""
    return checks.lost_orders(read_tables(spark, tables_dir))


def run_key_mismatch_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmatched child keys by cause for every child-parent relation."""
    return checks.key_mismatch_diagnosis(read_tables(spark, tables_dir))


def run_key_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair damaged join keys in copies of the tables, and rebuild the exact sales fact from them.

    Below ``repaired_root`` are published: ``key_repairs`` (the result), a copy
    of each child table with every row, and ``key_quarantine``, the rows whose
    key stays without a parent.
    """
    t, root = read_tables(spark, tables_dir), repaired_root(spark, tables_dir)
    found = publish_and_read(repairs.find_repairs(t), root, "key_repairs")
    publish(repairs.quarantine(t, found), root, "key_quarantine")
    fixed, names = repairs.repaired_tables(t, found)
    fixed = with_tables(fixed, {name: publish_and_read(checks.by_name(fixed)[name], root, name) for name in names})
    fact = order_plans.order_fact(fixed.orders, fixed.customers, fixed.items, fixed.payments, totals="exact")
    publish(fact, gold_root(spark, tables_dir), "order_fact_exact")
    return found


def standard_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the copies of the tables in ``tables_dir`` with one spelling per value."""
    return f"{shared_dir(spark)}/basketry/standard/{dataset_tag(tables_dir)}"


def run_silver_standardisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give categories, statuses and places one spelling in copies of their tables, and rebuild the marts that read them.

    Returns each value that changed, also published below ``standard_root`` as ``spelling_changes``.
    """
    t, root = read_tables(spark, tables_dir), standard_root(spark, tables_dir)
    changes = publish_and_read(standard_values.find_changes(t), root, "spelling_changes")
    copies = {name: publish_and_read(df, root, name) for name, df in standard_values.standardised(t, changes).items()}
    rebuild_marts(spark, tables_dir, with_tables(t, copies), marts.readers(standard_values.COLUMNS))
    return changes


def run_duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated rows and natural keys per table."""
    return checks.duplicate_key_report(read_tables(spark, tables_dir))


def run_cast_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values that would fail or change under the planned type migration."""
    return checks.cast_audit(read_tables(spark, tables_dir))


def run_column_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, sum, mean and NULL count of every numeric column."""
    return checks.column_snapshot(read_tables(spark, tables_dir))


def migrated_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the retyped copies of the tables in ``tables_dir``."""
    return f"{shared_dir(spark)}/basketry/migrated/{dataset_tag(tables_dir)}"


def _migrate(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    report = checks.migrate(spark, read_tables(spark, tables_dir), table, migrated_root(spark, tables_dir))
    return spark.createDataFrame(report.collect(), report.schema)


def run_items_type_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retype order_item_id to double into a verified copy, then rebuild the marts that read items."""
    report = _migrate(spark, tables_dir, "order_items")
    if report.first()["migrated"]:
        items = read_published(spark, migrated_root(spark, tables_dir), "order_items")
        t = with_tables(read_tables(spark, tables_dir), {"order_items": items})
        rebuild_marts(spark, tables_dir, t, marts.readers({"order_items": items.columns}))
    return report


def run_payments_type_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verified retype of the payment counters to int, into a new copy."""
    return _migrate(spark, tables_dir, "order_payments")


def run_products_type_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verified retype of the product measures to int; refused if a value does not fit."""
    return _migrate(spark, tables_dir, "product_catalog")


def typed_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the copies of the tables in ``tables_dir`` whose types follow the policy."""
    return f"{shared_dir(spark)}/basketry/typed/{dataset_tag(tables_dir)}"


def run_type_policy_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring every table to the type policy, in verified copies; one row per column."""
    return migrate_to_policy(spark, tables_dir, read_tables(spark, tables_dir))


def migrate_to_policy(spark: SparkSession, tables_dir: str, t: OrderTables) -> DataFrame:
    """Audit all tables, withdraw the marts that read a column whose type changes, write the copies, publish those marts again.

    A table with a value that doesn't fit gets no copy; marts read its source.
    Should a step fail, marts not yet rebuilt return as they were.
    """
    gold, root = gold_root(spark, tables_dir), typed_root(spark, tables_dir)
    audits = {name: type_policy.audit(df, TYPE_POLICY) for name, df in checks.by_name(t).items()}
    withdrawn = withdraw(spark, gold, marts.readers({name: a.changed for name, a in audits.items()}))
    try:
        copies, rows = {}, []
        for name, audited in audits.items():
            copy, figures, good = type_policy.write_copy(audited, root, name)
            rows += type_policy.report_rows(name, audited, TYPE_POLICY, copy, figures, good)
            if good:
                copies[name] = copy
        rebuild_marts(spark, tables_dir, with_tables(t, copies), list(withdrawn))
    finally:
        again = published_paths(spark, gold, list(withdrawn))
        if left := {name: path for name, path in withdrawn.items() if name not in again}:
            commit(spark, gold, left)
            register_views(spark, gold, list(left))
    return spark.createDataFrame(rows, type_policy.POLICY_REPORT)


# --- publishing every mart --------------------------------------------------------

MARTS = list(marts.READS)


def rebuild_marts(spark: SparkSession, tables_dir: str, t: OrderTables | None = None, names: list[str] = MARTS) -> DataFrame:
    """Recompute and publish marts; one row per mart with its published row count.

    ``t`` may hold other copies of the tables in ``tables_dir``.  Each mart is
    a new committed version: a failed run leaves the previous versions readable.
    """
    gold = gold_root(spark, tables_dir)
    made = marts.build(t or read_tables(spark, tables_dir), lambda name, df: publish_and_read(df, gold, name), names)
    register_views(spark, gold, list(made))
    return spark.createDataFrame([(name, df.count()) for name, df in made.items()], "mart string, row_count bigint")


def run_marts_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute and publish every mart; one row per mart with its row count."""
    return rebuild_marts(spark, tables_dir)


# --- cleaned layer ----------------------------------------------------------------

def run_silver_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the landing tables in ``tables_dir``; publish accepted and rejected rows per table."""
    root = f"{shared_dir(spark)}/basketry/silver/{dataset_tag(tables_dir)}"

    def write(df: DataFrame, name: str) -> DataFrame:
        return publish_and_read(df, root, name)

    summary = ingest.silver_ingest(spark, tables_dir, write)
    return spark.createDataFrame(summary.collect(), summary.schema).orderBy("table_name", "motivo")


# --- streams ----------------------------------------------------------------------

def stream_source(tables_dir: str, name: str) -> str:
    """Glob matching table ``name`` in ``tables_dir``, whether it is one file or a folder of files."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def _stream_root(spark: SparkSession, tables_dir: str, name: str) -> str:
    return f"{work_root(spark, tables_dir)}/streams/{name}"


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_review_upsert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process every review row present (resuming from saved progress) and return the current reviews."""
    root = _stream_root(spark, tables_dir, "review_upsert_stream")
    _run_to_end(stream_jobs.review_upsert_stream(spark, stream_source(tables_dir, "order_reviews"), root))
    return stream_jobs.current_reviews(spark, root)


def run_payments_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land each distinct payment row once from a stream; returns the landed table."""
    root = _stream_root(spark, tables_dir, "payments_dedup_stream")
    _run_to_end(stream_jobs.payments_dedup_stream(spark, stream_source(tables_dir, "order_payments"), root))
    return stream_jobs.landed_payments(spark, root)


def run_daily_orders_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and delivered orders per purchase day from a stream of order rows."""
    root = _stream_root(spark, tables_dir, "daily_orders_stream")
    _run_to_end(stream_jobs.daily_orders_stream(spark, stream_source(tables_dir, "order_headers"), root))
    return stream_jobs.daily_orders(spark, root)


def _fact_sources(tables_dir: str) -> dict[str, str]:
    return {t: stream_source(tables_dir, t) for t in
            ("order_headers", "order_customers", "order_items", "order_payments")}


def run_order_fact_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact sales fact maintained from four streams; returns the current fact."""
    root = _stream_root(spark, tables_dir, "order_fact_stream")
    _run_to_end(stream_jobs.order_fact_stream(spark, _fact_sources(tables_dir), root))
    return stream_jobs.current_fact(spark, root)


def run_monthly_sales_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly report maintained from four streams and published with each batch; returns the current report."""
    root, gold = _stream_root(spark, tables_dir, "monthly_sales_stream"), gold_root(spark, tables_dir)
    _run_to_end(stream_jobs.order_fact_stream(spark, _fact_sources(tables_dir), root, publish_to=gold))
    return stream_jobs.current_monthly_sales(spark, gold)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one basketry job.")
    parser.add_argument("job", help="job name, such as order_fact or monthly_sales")
    parser.add_argument("tables_dir", help="folder holding the input tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--shared", help="shared folder for outputs, when spark.checkpoint.dir is not set")
    parser.add_argument("--master", help="Spark master, such as local[8]")
    args = parser.parse_args(argv)
    extra = {"spark.checkpoint.dir": args.shared} if args.shared else {}
    spark = build_session(master=args.master, extra_conf=extra)
    fn = globals().get(f"run_{args.job}")
    if fn is None:
        raise SystemExit(f"unknown job {args.job}")
    fn(spark, args.tables_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
