"""The jobs over a folder of tables, with production settings.

Each takes (spark, tables_dir), where ``tables_dir`` holds ``documents`` and the
other tables as Parquet.  Tokenizer files come from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.bpe import encode_documents
from basketry.llm.exact_dedup import exact_duplicates
from basketry.llm.language_id import fit_language_model, predict_language
from basketry.llm.language_model import score_documents
from basketry.llm.lexical_search import search
from basketry.llm.near_dedup import near_duplicates
from basketry.llm.neighbours import nearest_neighbours
from basketry.llm.packing import pack
from basketry.llm.sampling import remainder
from basketry.llm.token_counts import count_tokens
from basketry.llm.toxicity import fit_toxicity_model, score_toxicity
from basketry.llm.url_filter import judge_urls

VOCABULARY = "word_bpe_49k.json"
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def vocabulary(name: str = VOCABULARY, folder: str | None = None) -> str:
    """Content of a tokenizer file; tasks get the content, not a path."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicates(documents(spark, tables_dir), words=3, percent=85)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 4096 tokens, similar documents side by side."""
    return pack(documents(spark, tables_dir), vocabulary(), with_ids=False)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the copy that stays and the size of its group."""
    return exact_duplicates(documents(spark, tables_dir))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    return encode_documents(documents(spark, tables_dir), vocabulary(), keep_ids=False)


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 2048 tokens."""
    return count_tokens(documents(spark, tables_dir), vocabulary().encode())


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document; every fifth document is held out from learning."""
    docs = documents(spark, tables_dir)
    held_out = remainder("doc_id", 5) == 0
    model = fit_language_model(docs, ~held_out)
    return predict_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document; every fifth document is held out from learning."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = remainder("doc_id", 5) == 0
    model = fit_toxicity_model(docs, labels, ~held_out)
    return score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document's text is; every tenth document is held out from learning."""
    docs = documents(spark, tables_dir)
    return score_documents(docs.select("doc_id", "text", (remainder("doc_id", 10) == 0).alias("held_out")))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be used, by their address."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return judge_urls(pages, spark.createDataFrame(URL_RULES, "rule string, verdict string"))


def benchmark_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents closest in wording to each benchmark item, to find leaked passages."""
    return search(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
