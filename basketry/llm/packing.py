"""Pack documents into training sequences so that neighbours are alike.

Each document's tokens give a hashed vector with few dimensions.  Documents are
sorted by where that vector lies on a Hilbert curve and laid end to end; the
line is cut every ``length`` tokens, so only the last sequence needs padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.bpe import encoded_batches, shared_encoder
from basketry.llm.hashing import mix
from basketry.llm.staging import TEXT_BATCH, staged

DIMENSIONS, BITS = 4, 12


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Distance along the Hilbert curve of grid cells (one row each, ``bits`` bits a dimension)."""
    x = cells.astype(np.int64).T.copy()
    size = len(x)
    for level in range(bits - 1, 0, -1):  # undo the turns of the curve, from the coarsest grid down
        below = (1 << level) - 1
        for i in range(size):
            high = (x[i] >> level) & 1 == 1
            swapped = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(high, below, swapped)
            x[i] ^= swapped if i else 0
    for i in range(1, size):  # Gray code over the dimensions
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(size):
            key = key << 1 | (x[i] >> level) & 1
    return key


def curve_keys(ids: np.ndarray, offsets: np.ndarray, dimensions: int = DIMENSIONS, bits: int = BITS) -> np.ndarray:
    """Curve position of each document's hashed token vector; documents without tokens get 0."""
    vocabulary = np.arange(int(ids.max(initial=0)) + 1, dtype=np.uint64)
    sums = np.empty((len(offsets) - 1, dimensions))
    for d in range(dimensions):
        weights = (mix(vocabulary * np.uint64(dimensions) + np.uint64(d + 1)) >> np.uint64(40)) / 2.0**23 - 1
        sums[:, d] = np.diff(np.concatenate([[0], np.cumsum(weights[ids])])[offsets])
    scale = np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    keys = hilbert_key(((sums / scale + 1) / 2 * (2**bits - 1)).round(), bits)
    return np.where(np.diff(offsets) > 0, keys, 0)


def _encode(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_encoder(vocabulary)
        kind = np.dtype("<u2" if max(len(bpe.tokens), end_id) < 2**16 else "<u4")
        for part, ids, offsets in encoded_batches(batches, bpe):
            small = ids.astype(kind)
            end = np.array([end_id], kind).tobytes()
            packed = [pa.compress(small[a:b].tobytes() + end, "zstd", asbytes=True) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(np.diff(offsets) + 1), pa.array(curve_keys(ids, offsets)),
                 pa.array([kind.itemsize] * len(packed), pa.int32()), pa.array(packed, pa.binary())],
                names=["doc_id", "doc_tokens", "curve", "width", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, doc_tokens long, curve long, width int, ids binary")


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens before each row within its partition."""
    total = 0
    for batch in batches:
        n = np.asarray(batch.column("doc_tokens"))
        ends = total + np.cumsum(n)
        total = int(ends[-1]) if len(n) else total
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("part"), batch.column("doc_tokens"),
                                          pa.array(ends - n)], names=["row", "part", "doc_tokens", "before"])


def _cut(length: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, n, width, packed, at in zip(*(batch.column(c).to_pylist() for c in
                                                      ("doc_id", "doc_tokens", "width", "ids", "at"))):
                ids = np.frombuffer(pa.decompress(packed, n * width, "zstd"), f"<u{width}").astype("<u4")
                start = 0
                while start < n:
                    room = min(n - start, length - (at + start) % length)
                    piece = ids[start:start + room]
                    rows.append((doc_id, start, room, zlib.crc32(piece.tobytes()), n, (at + start) // length,
                                 (at + start) % length, *([piece.astype(np.int32)] if with_ids else [])))
                    start += room
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            columns = [pa.array(c, pa.int64()) for c in list(zip(*rows))[:7]] if rows else [pa.array([], pa.int64())] * 7
            if with_ids:
                names, columns = [*names, "ids"], [*columns, pa.array([r[7] for r in rows], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=names)
    return run


def pack(docs: DataFrame, vocabulary: str, length: int = 4096, end_id: int = 2, with_ids: bool = True) -> DataFrame:
    """Lay all documents end to end along the curve and cut them into sequences of ``length`` tokens.

    Takes ``doc_id`` and ``text`` (null counts as empty) and the tokenizer
    file's content.  Every document ends with ``end_id``, so an empty one has
    one token.  Returns one row per piece: doc_id, start (the document's tokens
    before it), length, ids_crc32 (of the ids as little-endian unsigned 32-bit
    integers), doc_tokens, sequence_id, offset (in that sequence) and, with
    ``with_ids``, the piece's ids.  Repeated rows are packed as often as they
    come.  An empty table gives no pieces.
    """
    spark = docs.sparkSession
    encoded = staged(_encode(docs, vocabulary, end_id).withColumn("row", F.monotonically_increasing_id()), "encoded",
                     batch_bytes=TEXT_BATCH)
    ordered = (encoded.select("row", "doc_id", "curve", "doc_tokens")
               .repartitionByRange(F.col("curve"), F.col("doc_id"), F.col("row")).sortWithinPartitions("curve", "doc_id", "row")
               .select("row", F.spark_partition_id().alias("part"), "doc_tokens"))
    line = staged(ordered.mapInArrow(_running, "row long, part int, doc_tokens long, before long"), "line")
    # One number per partition of the sort, whatever the number of documents.
    sizes = {r["part"]: r["n"] for r in line.groupBy("part").agg(F.sum("doc_tokens").alias("n")).collect()}
    firsts, total = [], 0
    for part in sorted(sizes):
        firsts.append((part, total))
        total += sizes[part]
    places = (line.join(F.broadcast(spark.createDataFrame(firsts, "part int, first long")), "part")
              .select("row", (F.col("first") + F.col("before")).alias("at")))
    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
              + ", ids array<int>" * with_ids)
    return encoded.drop("curve").join(places, "row").drop("row").mapInArrow(_cut(length, with_ids), schema)
