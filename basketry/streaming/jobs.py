"""Streaming jobs over landing folders of the order tables.

Each function starts a query and returns the ``StreamingQuery``; pass
``available_now=True`` to process everything present and stop (a scheduled
incremental run), or leave it running with a processing-time trigger.
``current_*`` functions read the maintained tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.operators.publish import read_published
from basketry.plans.reviews import latest_versions, reviews_table
from basketry.sources.tables import RAW_SCHEMAS
from basketry.streaming import sales
from basketry.streaming.changelog import read_latest, write_changes


def read_stream(spark: SparkSession, source: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream of the rows of ``table`` from ``source`` (a folder, or a glob with ``basePath``)."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if any(ch in source for ch in "*?["):
        reader = reader.option("basePath", source.rsplit("/", 1)[0])
    return reader.parquet(source)


def _start(writer, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


# --- current-state reviews --------------------------------------------------------

def review_upsert_stream(spark: SparkSession, source: str, root: str, available_now: bool = True,
                         interval: str = "1 minute", max_files: int | None = None, buckets: int = 64) -> StreamingQuery:
    """Keep the current-review table under ``root`` up to date from a stream of review rows.

    Each micro-batch is merged into the buckets of reviews that it touches;
    the newest version of a review stays, so an older one arriving later never
    wins.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        reviews_table(batch.sparkSession, root, buckets).merge(batch, latest_versions, batch_id)

    stream = read_stream(spark, source, "order_reviews", max_files)
    return _start(stream.writeStream.foreachBatch(merge), f"{root}/_progress", available_now, interval)


def current_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The current-review table maintained by ``review_upsert_stream``."""
    return reviews_table(spark, root).read()


# --- landed payments without exact repeats ----------------------------------------

def payments_dedup_stream(spark: SparkSession, source: str, root: str, available_now: bool = True,
                          interval: str = "1 minute", max_files: int | None = None) -> StreamingQuery:
    """Append each distinct payment row once to the Parquet table ``root/table``.

    Streaming deduplication keeps one state entry per distinct row, on the
    executors' disks instead of in their memory, and checkpointed (spread over
    the shuffle partitions); the file sink's commit log makes the output
    exactly-once across restarts.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    stream = read_stream(spark, source, "order_payments", max_files)
    cols = [f.name for f in RAW_SCHEMAS["order_payments"].fields]
    writer = stream.dropDuplicates(cols).writeStream.format("parquet").option("path", f"{root}/table")
    return _start(writer.outputMode("append"), f"{root}/_checkpoint", available_now, interval)


def landed_payments(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMAS["order_payments"]).parquet(f"{root}/table")


# --- orders per purchase day ------------------------------------------------------

def daily_orders_stream(spark: SparkSession, source: str, root: str, available_now: bool = True,
                        interval: str = "1 minute", max_files: int | None = None) -> StreamingQuery:
    """Orders and delivered orders per purchase day, late rows included.

    A streaming aggregate with no watermark keeps one state row per day
    (bounded by the calendar), so a row arriving months late still counts;
    each micro-batch logs only the days it changed.
    """
    stream = read_stream(spark, source, "order_headers", max_files)
    counts = stream.groupBy(F.to_date("data_compra").alias("data")).agg(
        F.count(F.lit(1)).alias("pedidos"),
        F.count_if(F.col("status_pedido") == "delivered").alias("entregues"))

    def log(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, f"{root}/changes", batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(log)
    return _start(writer, f"{root}/_checkpoint", available_now, interval)


def daily_orders(spark: SparkSession, root: str) -> DataFrame:
    latest = read_latest(spark, f"{root}/changes", ["data"], ["data", "pedidos", "entregues"])
    if latest is None:
        return spark.createDataFrame([], "data date, pedidos bigint, entregues bigint")
    return latest


# --- incremental sales fact and monthly report ------------------------------------

def _tagged(stream: DataFrame, table: str) -> DataFrame:
    """Rows of one table as one column of its own, so that four tables fit one stream."""
    return stream.select(F.lit(table).alias("src"), F.struct(*stream.columns).alias(table))


def order_fact_stream(spark: SparkSession, sources: dict[str, str], root: str, available_now: bool = True,
                      interval: str = "1 minute", max_files: int | None = None, buckets: int = 64,
                      publish_to: str | None = None) -> StreamingQuery:
    """Maintain the order-level sales fact under ``root`` as the four tables arrive as streams.

    Each micro-batch is merged into the orders that it touches (see
    ``basketry.streaming.sales``), so the result doesn't depend on arrival
    order or batching, and a replayed batch changes nothing.  ``buckets`` (fixed
    at the first batch) should keep a bucket near 128 MB.  With ``publish_to``,
    the monthly report is published there after each batch.
    """
    streams = [_tagged(read_stream(spark, sources[t], t, max_files), t) for t in sales.TABLES]
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            arrived = {t: batch.where(F.col("src") == t).select(f"{t}.*") for t in sales.TABLES}
            sales.merge_arrivals(batch.sparkSession, root, arrived, batch_id, buckets, publish_to)
        finally:
            batch.unpersist()

    return _start(union.writeStream.foreachBatch(process), f"{root}/_progress", available_now, interval)


def current_fact(spark: SparkSession, root: str, totals: str = "exact") -> DataFrame:
    """The sales fact maintained by ``order_fact_stream``."""
    return sales.current_fact(spark, root, totals)


def current_monthly_sales(spark: SparkSession, published: str) -> DataFrame:
    """The monthly report last published below ``published``, in month order."""
    return read_published(spark, published, "monthly_sales").orderBy(F.asc_nulls_last("ano_mes"))
