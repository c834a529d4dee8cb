"""Current-state reviews and review scores by delivery outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions import round_ratio
from basketry.operators.keyed_table import KeyedTable
from basketry.plans.orders import delivery_outcome
from basketry.sources.tables import RAW_SCHEMAS

REVIEW_KEY = ["review_id", "order_id"]
REVIEW_VALUES = ["review_score", "review_comment_title", "review_comment_message",
                 "review_creation_date", "review_answer_timestamp", "created_at", "updated_at"]


def latest_versions(reviews: DataFrame, values: list[str] = REVIEW_VALUES) -> DataFrame:
    """One row per (review_id, order_id): ``values`` of the version with the greatest ``updated_at``.

    NULL ``updated_at`` counts lowest; ties go to the greatest ``created_at``.
    Implemented as a ``max`` over a struct that starts with the ordering
    fields, so it is a partial aggregate: a review with many versions is
    reduced on the map side instead of being gathered in one task.
    Merging is idempotent and order independent, so re-merging a batch or
    merging an older version late never changes the result.
    """
    newest = F.max(F.struct(F.col("updated_at").alias("_u"), F.col("created_at").alias("_c"),
                            *[F.col(c) for c in values]))
    return (reviews.groupBy(*REVIEW_KEY).agg(newest.alias("_v"))
            .select(*REVIEW_KEY, *[F.col(f"_v.{c}").alias(c) for c in values]))


def reviews_table(spark: SparkSession, root: str, buckets: int = 64) -> KeyedTable:
    """The current-review table below ``root``; merge rows into it with ``latest_versions``."""
    return KeyedTable(spark, f"{root}/reviews", REVIEW_KEY, RAW_SCHEMAS["order_reviews"], buckets)


def review_delay_impact(reviews: DataFrame, fact: DataFrame) -> DataFrame:
    """Review count, mean score and share of 1-2 scores per delivery outcome."""
    current = latest_versions(reviews, ["review_score"]).where(F.col("review_score").isNotNull()).select("order_id", "review_score")
    outcome = delivery_outcome(fact).select(F.col("id_pedido").alias("order_id"), "situacao_logistica")
    scored = current.join(outcome, "order_id")
    agg = scored.groupBy("situacao_logistica").agg(
        F.count(F.lit(1)).alias("avaliacoes"),
        F.sum("review_score").alias("_s"),
        F.count_if(F.col("review_score") <= 2).alias("_low"))
    return agg.select("situacao_logistica", "avaliacoes",
                      (F.col("_s").cast("double") / F.col("avaliacoes")).alias("nota_media"),
                      round_ratio(F.col("_low") * 100, F.col("avaliacoes")).alias("percentual_nota_baixa"))


def review_text_quality(reviews: DataFrame, fact: DataFrame) -> DataFrame:
    """Per delivery outcome: current reviews, share with a written message and its mean length.

    A message counts when it has a character other than white space after
    trimming; its length is the number of characters after trimming.
    Current reviews are joined to the sales fact's orders, as in
    ``review_delay_impact``.
    """
    current = latest_versions(reviews, ["review_comment_message"]).select(
        "order_id", F.regexp_replace("review_comment_message", r"^\s+|\s+$", "").alias("_text"))
    outcome = delivery_outcome(fact).select(F.col("id_pedido").alias("order_id"), "situacao_logistica")
    written = F.col("_text").isNotNull() & (F.length("_text") > 0)
    agg = current.join(outcome, "order_id").groupBy("situacao_logistica").agg(
        F.count(F.lit(1)).alias("avaliacoes"),
        F.count_if(written).alias("com_mensagem"),
        F.sum(F.when(written, F.length("_text"))).alias("_chars"))
    return agg.select("situacao_logistica", "avaliacoes", "com_mensagem",
                      round_ratio(F.col("com_mensagem") * 100, F.col("avaliacoes")).alias("percentual_com_mensagem"),
                      F.try_divide(F.col("_chars").cast("double"), F.col("com_mensagem")).alias("media_caracteres"))
