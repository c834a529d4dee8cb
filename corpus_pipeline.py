"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, tables_dir) and works on what the one before it
kept.  All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.exact_dedup import exact_duplicates, normalized
from basketry.llm.language_id import UNKNOWN, fit_language_model, predict_language
from basketry.llm.near_dedup import near_duplicates
from basketry.llm.packing import pack
from basketry.llm.queries import documents, vocabulary
from basketry.llm.staging import staged
from basketry.llm.toxicity import fit_toxicity_model, score_toxicity


def _apart(docs: DataFrame) -> DataFrame:
    """The text, and all other columns in one, so that none of them can clash with a new one."""
    return docs.select("text", F.struct(F.lit(0).alias("_"), *(docs[c] for c in docs.columns if c != "text")).alias("rest"))


def _together(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The documents as they were before ``_apart``."""
    return rows.select(*(F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in columns))


def _kept(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Rows whose doc_id stays; rows without one stay if any of them does."""
    ids = decisions.where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without text or letters, and those that fit no language well.

    If no document names its language, there is nothing to learn from, and all stay.
    """
    model = fit_language_model(docs, F.lit(True))
    if not model.languages:
        return docs
    found = predict_language(_apart(docs), model)
    return _together(found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5)), docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not; without toxic labels all stay."""
    model = fit_toxicity_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), F.lit(True))
    return _together(score_toxicity(_apart(docs), model).where("predicted = 0"), docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of equal texts, and one of repeated rows; documents without a doc_id go by their text alone."""
    found = exact_duplicates(docs).where("kept")
    digest = F.when(docs["doc_id"].isNull(), F.sha2(normalized(), 256))
    kept = found.select(F.col("doc_id").alias("kept_id"), F.when(F.col("doc_id").isNull(), F.col("text_sha256")).alias("kept_text"))
    stays = docs["doc_id"].eqNullSafe(kept["kept_id"]) & digest.eqNullSafe(kept["kept_text"])
    return docs.join(kept, stays, "left_semi").dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return _kept(docs, near_duplicates(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay the rest out in sequences of 4096 tokens."""
    return pack(docs, vocabulary(), with_ids=False)


STAGES = [("language ID", identify_language), ("toxicity", drop_toxic), ("exact dedup", drop_exact_copies),
          ("near dedup", drop_near_copies), ("packing", pack_sequences)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written before the next stage reads it."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
