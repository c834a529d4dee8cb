"""Ranked lexical search with Fagin's "no random access" algorithm, exact to the last tie.

Documents are counted once into a forward index that holds the terms asked for.
Each task then inverts its documents into lists sorted by impact and reads them
layer by layer.  What has been read gives a document its lower bound; what is
left of the lists it hasn't been met in gives the upper one.  A query is done
once every document that may still rank has a final score.  The best scores of
earlier documents carry over, so later ones are often ruled out by a first layer.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.hashing import slices
from basketry.llm.staging import staged

# In UTF-8, every byte of a character beyond ASCII is 0x80 or more.
_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
_GAP = re.compile(rb"[^0-9a-z\x80-\xff]")
_PIECE = 1_000_000
_FIRST_LAYER = 64
RESULT = "item_id long, rank int, doc_id long, score long"


def term_counts(text: bytes) -> Counter[bytes]:
    """How often each term occurs: runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z."""
    data, counts, start = text.lower(), Counter(), 0
    while start < len(data):
        gap = _GAP.search(data, start + _PIECE)
        stop = gap.start() if gap else len(data)
        counts.update(_TERM.findall(data, start, stop))
        start = stop
    return counts


def _count(numbers: dict[bytes, int]):
    """Forward index rows: the document's terms in all, and its counts of the numbered ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                ids, texts = (batch.column(c).slice(a, b - a) for c in ("doc_id", "text"))
                lengths, ends, terms, times = [], [0], [], []
                for text in texts.cast(pa.large_binary()).to_pylist():
                    counts = term_counts(text or b"")
                    held = counts.keys() & numbers.keys()
                    lengths.append(counts.total())
                    terms += [numbers[t] for t in held]
                    times += [counts[t] for t in held]
                    ends.append(len(terms))
                ends = pa.array(ends, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))], names=["doc_id", "length", "terms", "times"])
    return run


def resolve(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``k`` best, with their final scores.

    Each list holds documents (0 to ``n_docs`` - 1, none twice) and what they
    gain by it, highest gain first.  ``floor`` is a score that ``k`` documents
    elsewhere reach; lower ones are out.
    """
    lower, seen = np.zeros(n_docs, np.int64), np.zeros((len(lists), n_docs), bool)
    depth, layer = 0, _FIRST_LAYER
    while True:
        ahead = np.zeros(len(lists), np.int64)
        for i, (docs, gains) in enumerate(lists):
            met = docs[depth:depth + layer]
            lower[met] += gains[depth:depth + layer]
            seen[i, met] = True
            if depth + layer < len(docs):
                ahead[i] = gains[depth + layer]
        depth, layer = depth + layer, layer * 4
        left = ahead.nonzero()[0]
        slack = ahead[left] @ ~seen[left] if len(left) else np.zeros(n_docs, np.int64)
        reached = int(np.partition(lower, -k)[-k]) if n_docs >= k else 0
        may_rank = lower + slack >= max(reached, floor, 1)
        if not (may_rank & (slack > 0)).any():
            found = may_rank.nonzero()[0]
            return found, lower[found]


def _best(scores: np.ndarray, ids: np.ndarray, unknown: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((ids, unknown, -scores))[:k]
    return scores[order], ids[order], unknown[order]


def _rank(queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    """The ``k`` best documents of a partition for each query (its terms and how often it has them)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool))] * len(queries)
        for batch in batches:
            ids, lengths, terms, times = batch.columns
            unknown, ids = np.asarray(ids.is_null()), np.asarray(ids.fill_null(0))
            norms = np.array([12 * (75 + 25 * n * n_docs // n_terms) for n in lengths.to_pylist()], np.int64)
            doc = np.repeat(np.arange(len(ids)), np.diff(np.asarray(terms.offsets)))
            term, times = np.asarray(terms.flatten()), np.asarray(times.flatten())
            impact = 1_000_000_000 * times // (1000 * times + norms[doc])
            order = np.lexsort((-impact, term))
            doc, impact = doc[order], impact[order]
            edges = np.searchsorted(term[order], np.arange(len(weights) + 1))
            for q, (own, repeats) in enumerate(queries):
                lists = [(doc[edges[t]:edges[t + 1]], impact[edges[t]:edges[t + 1]] * (weights[t] * n))
                         for t, n in zip(own, repeats) if weights[t] and edges[t] < edges[t + 1]]
                if lists:
                    floor = int(best[q][0][-1]) if len(best[q][0]) == k else 0
                    found, scores = resolve(lists, len(ids), k, floor)
                    best[q] = _best(*(np.concatenate(x) for x in zip(best[q], (scores, ids[found], unknown[found]))), k)
        scores, ids, unknown = (np.concatenate(x) for x in zip(*best))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best), dtype=np.int32), [len(x[0]) for x in best])),
             pa.array(ids, mask=unknown), pa.array(scores)], names=["query", "doc_id", "score"])
    return run


def _search_part(docs: DataFrame, items: list, k: int) -> DataFrame:
    """Rank all documents for items that are few enough to be sent to every task."""
    spark = docs.sparkSession
    counts = [term_counts((r["text"] or "").encode()) for r in items]
    numbers = {t: i for i, t in enumerate(sorted(set().union(*counts)))}
    index = staged(docs.select("doc_id", "text").mapInArrow(
        _count(numbers), "doc_id long, length long, terms array<int>, times array<long>"), "terms")
    total = index.agg(F.count_if(F.col("length") > 0).alias("docs"), F.coalesce(F.sum("length"), F.lit(0)).alias("terms")).first()
    weights = np.zeros(len(numbers), np.int64)
    for r in index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect():
        weights[r["term"]] = math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * r["n"] + 1)))
    queries = [(np.array([numbers[t] for t in c], np.int64), np.array(list(c.values()), np.int64)) for c in counts]
    found = index.where("length > 0").mapInArrow(_rank(queries, weights, total["docs"], max(total["terms"], 1), k),
                                                 "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(items)], "query int, item_id long")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))


def search(docs: DataFrame, items: DataFrame, k: int = 20, part_bytes: int = 1_000_000) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each row of ``items``: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored.  A term's gain grows with its rarity and its share of the document
    (whole numbers, so sums don't depend on their order).  Equal scores go by
    ascending doc_id, a null one last.  A null or empty text has no terms: such
    a document is never found, such an item finds nothing.  Repeated rows of
    either table count as rows of their own.  Items are taken in parts of about
    ``part_bytes`` of text; every part is held against all documents.
    """
    items = items.select("item_id", "text")
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    found = [_search_part(docs, rows, k) for i in range(parts) if (rows := items.where(part == i).collect())]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], RESULT)
