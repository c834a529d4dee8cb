"""Exact duplicates through an extendible-hash index on shared files.

A directory maps the leading bits of a text's hash to buckets.  It starts with
one bucket and doubles whenever a bucket holds too many bytes, splitting that
bucket in two.  Each bucket has one owner task, which walks its key range,
chains texts that share a hash and tells them apart by their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.hashing import slices
from basketry.llm.staging import staged

_BLANKS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"  # every run of white space but a single space


def normalized(text: str = "text") -> F.Column:
    """A text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), _BLANKS, " ")


def directory(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """First hash prefix of every bucket, from the bytes that each prefix of the finest depth holds.

    ``sizes`` has a power of two entries.  A bucket over ``capacity`` is split
    by its next bit until it fits or is one prefix.
    """
    sums = np.concatenate([[0], np.cumsum(sizes)])
    open_, firsts = [(0, len(sizes))], []
    while open_:
        first, width = open_.pop()
        if width > 1 and sums[first + width] - sums[first] > capacity:
            open_ += [(first + width // 2, width // 2), (first, width // 2)]
        else:
            firsts.append(first)
    return np.array(firsts)


def _combine(firsts: np.ndarray, depth: int):
    """Within each batch, one row per distinct text with the ids that have it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text"), 8_000_000):
                part = batch.slice(a, b - a)
                texts, keys, ids = (part.column(c).to_pylist() for c in ("text", "key", "doc_id"))
                members: dict[str, list] = {}
                where: dict[str, int] = {}
                for text, key, doc_id in zip(texts, keys, ids):
                    members.setdefault(text, []).append(doc_id)
                    where[text] = key
                key = np.fromiter(where.values(), np.int64, len(where))
                bucket = np.searchsorted(firsts, (key.view(np.uint64) >> np.uint64(64 - depth)).astype(np.int64), "right") - 1
                rows = [sorted(x, key=lambda i: (i is None, i or 0)) for x in members.values()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket, pa.int32()), pa.array(key), pa.array([r[0] for r in rows], pa.int64()),
                     pa.array(list(members), pa.string()), pa.array(rows, pa.list_(pa.int64()))],
                    names=["bucket", "key", "first_id", "text", "doc_ids"])
    return run


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk a key range in order; rows of one key come together, smallest id first."""
    current, chain = None, {}
    for batch in batches:
        out = []
        for bucket, key, first_id, text, ids in zip(*(batch.column(c).to_pylist() for c in
                                                      ("bucket", "key", "first_id", "text", "doc_ids"))):
            if (bucket, key) != current:
                current, chain = (bucket, key), {}
            new = text not in chain
            if new:
                chain[text] = (len(chain), first_id, hashlib.sha256(text.encode()).hexdigest())
            out.append((bucket, key, *chain[text], new, ids))
        columns = list(zip(*out)) or [[]] * 7
        kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.bool_(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         names=["bucket", "key", "place", "keep_id", "text_sha256", "first", "doc_ids"])


def build_index(docs: DataFrame, bucket_bytes: int = 64_000_000, key_bits: int = 64) -> DataFrame:
    """The index of all texts: bucket, key, place in the key's chain, keep_id, text_sha256, first, doc_ids.

    A text that many rows share has one entry per batch that it came in; the
    ``first`` of them begins with keep_id.
    ``key_bits`` shortens the hash, so that unequal texts meet in one chain.
    """
    key = F.xxhash64("text")
    if key_bits < 64:
        key = F.shiftleft(F.shiftrightunsigned(key, 64 - key_bits), 64 - key_bits)
    texts = docs.select("doc_id", normalized().alias("text")).withColumn("key", key)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    depth = int(np.ceil(np.log2(max(1, total / bucket_bytes)))) + 4
    prefix = F.shiftrightunsigned("key", 64 - depth)
    held = (texts.groupBy("key").agg(F.max(F.octet_length("text")).alias("n"))  # copies take no room of their own
            .groupBy(prefix.alias("prefix")).agg(F.sum("n").alias("n")).collect())
    sizes = np.zeros(2**depth, np.int64)
    for row in held:
        sizes[row["prefix"]] = row["n"]
    firsts = directory(sizes, bucket_bytes)
    combined = texts.mapInArrow(_combine(firsts, depth),
                                "bucket int, key long, first_id long, text string, doc_ids array<long>")
    owned = (combined.repartitionById(len(firsts), F.col("bucket"))
             .sortWithinPartitions("bucket", "key", F.asc_nulls_last("first_id")))
    return staged(owned.mapInArrow(_own, "bucket int, key long, place int, keep_id long, text_sha256 string, "
                                         "first boolean, doc_ids array<long>"), "index")


def exact_duplicates(docs: DataFrame, bucket_bytes: int = 64_000_000, key_bits: int = 64) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are the same after each run of white space
    became one space; null counts as empty.  Of equal texts the row with the
    smallest doc_id stays (a null doc_id only if the group has no other).  Of
    repeated rows with that id, one has ``kept`` true.
    """
    index = build_index(docs, bucket_bytes, key_bits)
    entry = ["bucket", "key", "place"]
    sizes = index.groupBy(*entry).agg(F.sum(F.size("doc_ids")).cast("long").alias("group_size"))
    return (index.join(sizes, entry)
            .select("keep_id", "group_size", "text_sha256", "first", F.posexplode("doc_ids").alias("at", "doc_id"))
            .select("doc_id", "keep_id", "group_size", (F.col("first") & (F.col("at") == 0)).alias("kept"), "text_sha256"))
