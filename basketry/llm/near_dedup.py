"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

A sketch has one coordinate per bin.  In each round every shingle is thrown
into one bin, and a bin keeps the smallest shingle of the first round that
reached it; after as many rounds as bins, the last rounds fill one bin each with
certainty.  Long texts are done after a few rounds, and all coordinates behave
as independent samples of the set.  Documents that agree in a whole band of
coordinates, and in most of the rest, are compared on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import components
from basketry.llm.hashing import as_text, mix, slices, word_hashes
from basketry.llm.staging import TEXT_BATCH, staged

BINS = 252
_TRAITS = [f"trait_{i}" for i in range(8)]
_EMPTY = np.uint64(2**64 - 1)
_MISSED = 1e-5  # chance that a pair just at the threshold shares no band


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words, and the offsets of each text's.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    sets = []
    for first, last in slices(texts, 250_000):  # hashing takes some fifty bytes for each byte of text
        hashes, offsets = word_hashes(texts.slice(first, last - first))
        rolled = np.zeros(len(hashes), np.uint64)
        for i in range(words):
            shifted = np.zeros_like(hashes)
            shifted[:len(hashes) - i or None] = hashes[i:] if i < len(hashes) else 0
            rolled = mix(rolled * np.uint64(31) + shifted)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if b - a >= words:
                sets.append(np.unique(rolled[a:b - words + 1]))
            else:
                places = np.arange(1, b - a + 1, dtype=np.uint64)
                sets.append(mix(mix(hashes[a:b] ^ places).sum(keepdims=True))[:b - a])
    return np.concatenate([*sets, np.empty(0, np.uint64)]), np.cumsum([0, *map(len, sets)])


def sketches(shingles: np.ndarray, offsets: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One row of ``bins`` coordinates for each non-empty set of shingles; rows of empty sets mean nothing."""
    rows = len(offsets) - 1
    done = np.full((rows, bins), _EMPTY)
    left, found = np.flatnonzero(np.diff(offsets)), done[np.diff(offsets) > 0]  # rows that still have empty bins
    owner = np.repeat(np.arange(len(left)), np.diff(offsets)[left])
    for turn in range(2 * bins):
        value = mix(shingles ^ np.uint64((turn + 1) * 0xD1342543DE82EF95 % 2**64))
        now = np.full(found.size, _EMPTY)
        np.minimum.at(now, owner * bins + ((value % np.uint64(bins)).astype(np.int64) if turn < bins else turn - bins), value)
        found = np.where(found == _EMPTY, now.reshape(found.shape), found)
        more = (found == _EMPTY).any(axis=1)
        done[left[~more]] = found[~more]
        if not more.any():
            break
        shingles, owner = shingles[more[owner]], (np.cumsum(more) - 1)[owner[more[owner]]]
        left, found = left[more], found[more]
    return done


def band_rows(similarity: float, bins: int = BINS) -> int:
    """Coordinates in a band: as many as keep the chance of missing a pair at the threshold below ``_MISSED``."""
    fitting = [r for r in range(1, 20) if (1 - similarity**r) ** (bins // r) <= _MISSED]
    return max(fitting, default=1)


def traits(sketch: np.ndarray) -> np.ndarray:
    """Two bits of every coordinate, as eight signed integers a row; equal coordinates have equal bits."""
    bits = [np.packbits(sketch >> np.uint64(at) & np.uint64(1) == 1, axis=1) for at in (20, 21)]
    return np.concatenate([np.pad(b, ((0, 0), (0, 32 - b.shape[1]))) for b in bits], axis=1).view(np.int64)


def most_different(similarity: float, bins: int = BINS) -> int:
    """Differing bits of ``traits`` that a pair at the threshold exceeds once in 300,000 times."""
    differing = bins * (1 - similarity)
    return int(np.ceil(differing + 4.5 * np.sqrt(differing / 2 + differing * similarity)))


def _signed(words: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_text(batch.column("text"))
            for a, b in slices(texts, 2_000_000):
                shingles, offsets = shingle_sets(texts.slice(a, b - a), words)
                sizes = np.diff(offsets)
                sketch = sketches(shingles, offsets)
                bands = np.zeros((b - a, BINS // rows), np.uint64)
                for i in range(rows):
                    bands = mix(bands * np.uint64(31) + sketch[:, i:BINS // rows * rows:rows])
                bands = mix(bands + np.arange(BINS // rows, dtype=np.uint64)).view(np.int64)
                sums = [np.diff(np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles + np.uint64(s)))])[offsets]).view(np.int64)
                        for s in (1, 2)]
                lists = pa.ListArray.from_arrays(np.arange(b - a + 1, dtype=np.int32) * bands.shape[1], bands.ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a).cast(pa.int64()), pa.array(sizes), pa.array(sums[0]),
                     pa.array(sums[1]), lists, *map(pa.array, traits(sketch).T.copy())],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands", *_TRAITS])
    return run


def _linked(words: int, percent: int):
    """Keep pairs whose full shingle sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = as_text(batch.column("text_a")), as_text(batch.column("text_b"))
            for i in range(0, len(left), 200):
                sets = [shingle_sets(t.slice(i, 200), words) for t in (left, right)]
                kept = []
                for j in range(len(left.slice(i, 200))):
                    x, y = (s[o[j]:o[j + 1]] for s, o in sets)
                    common = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                    kept.append(100 * common >= percent * (len(x) + len(y) - common))
                part = batch.slice(i, 200).select(["a", "b"])
                yield part.filter(pa.array(kept, pa.bool_()))
    return run


def _differences(words: int, percent: int):
    """What each text's shingles and its leader's do not share, and how many of the rarest must be looked up.

    Two texts that are linked, but not both with their leader, differ from it
    in the same way: of the differences D of either, over
    (D - c * (own size - leader's size)) / 2 are common to both, c being
    (1 - similarity) / (1 + similarity).  So one lies in the first ``known`` of
    that text's differences, in any fixed order, and in the first ``asked`` of
    the other's, which is not linked with the leader.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, leader = as_text(batch.column("text")), as_text(batch.column("leader_text"))
            for i in range(0, len(own), 200):
                part = batch.slice(i, 200)
                sets = [shingle_sets(t.slice(i, 200), words) for t in (own, leader)]
                found, known, asked = [], [], []
                for j in range(part.num_rows):
                    x, y = (s[o[j]:o[j + 1]] for s, o in sets)
                    apart = np.setxor1d(x, y, assume_unique=True)
                    n, total = len(apart), len(x) + len(y)
                    found.append(apart.view(np.int64))
                    known.append(n - (n * (100 + percent) - (100 - percent) * (len(x) - len(y))) // (2 * (100 + percent)))
                    linked = 100 * (total - n) >= percent * (total + n)
                    asked.append(0 if linked else min(n, (100 - percent) * len(x) // percent + 1))
                yield pa.RecordBatch.from_arrays(
                    [*part.select(["node", "part", "leader"]).columns, pa.array(found, pa.list_(pa.int64())),
                     pa.array(known, pa.int64()), pa.array(asked, pa.int64())],
                    names=["node", "part", "leader", "apart", "known", "asked"])
    return run


def _same_differences(family: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs of different parts that may be linked, though not both with their common leader.

    ``family`` has columns node, part and leader.
    """
    with_texts = (family.join(texts, "node")
                  .join(texts.select(F.col("node").alias("leader"), F.col("text").alias("leader_text")), "leader"))
    differences = staged(with_texts.mapInArrow(
        _differences(words, percent),
        "node long, part long, leader long, apart array<long>, known long, asked long"), "differences", batch_bytes=TEXT_BATCH)
    single = differences.select("node", "part", "leader", "known", "asked", F.size("apart").alias("n"),
                                F.explode("apart").alias("item"))
    uses = single.groupBy("leader", "item").agg(F.count("*").alias("uses")).where("uses > 1")
    # Rarest first; those that only one text has come before all others and find no partner.
    ranked = (single.join(uses, ["leader", "item"]).groupBy("node", "part", "leader", "known", "asked", "n")
              .agg(F.sort_array(F.collect_list(F.struct("uses", "item"))).alias("items"))
              .select("node", "part", "leader", "known", "asked", (F.col("n") - F.size("items")).alias("alone"),
                      F.posexplode("items").alias("at", "found"))
              .select("node", "part", "leader", "known", "asked", (F.col("alone") + F.col("at")).alias("at"), "found.item"))
    ranked = staged(ranked.where("at < greatest(known, asked)"), "ranked")
    others = ranked.where("at < known").select("leader", "item", F.col("node").alias("node_b"), F.col("part").alias("part_b"))
    return (ranked.where("at < asked").join(others, ["leader", "item"])
            .where("part != part_b").select("node", "node_b"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Two documents are linked when their sets of ``words``-word shingles have at
    least ``percent`` hundredths of their union in common; component_id is the
    smallest doc_id reachable over links, and that document is kept.  Texts
    that are null or have no word are linked with nothing.  Documents with
    the same set are one node.  Within a band, each is compared first with
    its leader and with one other; of what those links leave apart, texts that
    differ from the leader in the same way are compared.  Rows that repeat a
    doc_id repeat in the result.
    """
    rows = band_rows(percent / 100)
    signed = staged(docs.select("doc_id", "text").mapInArrow(
        _signed(words, rows), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, "
                                + ", ".join(f"{t} long" for t in _TRAITS)), "sketches", batch_bytes=TEXT_BATCH)
    same = ["n_shingles", "set_a", "set_b"]
    nodes = (signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
             .agg(F.min(F.struct("doc_id", "bands", *_TRAITS)).alias("first")).select(*same, "first.*"))
    nodes = staged(nodes.withColumnRenamed("doc_id", "node"), "nodes")
    banded = nodes.select("node", F.col("n_shingles").alias("n"), F.explode("bands").alias("band"), *_TRAITS)
    shared = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    met = staged(banded.join(shared, "band"), "bands")
    texts = staged(docs.select(F.col("doc_id").alias("node"), "text").join(met.select("node").distinct(), "node")
                   .dropDuplicates(["node"]), "texts")
    differing = sum((F.bit_count(F.col(t).bitwiseXOR(F.col(f"{t}_b"))) for t in _TRAITS), F.lit(0))
    close = (F.least("n", "n_b") * 100 >= F.greatest("n", "n_b") * percent) & (differing <= most_different(percent / 100))

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")).distinct()
        with_texts = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
                      .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))
        return staged(with_texts.mapInArrow(_linked(words, percent), "a long, b long"), "links", batch_bytes=TEXT_BATCH)

    reach = met.groupBy("node").agg(F.sum("members").alias("reach"))  # an original shares more bands than its copies do
    widest = F.struct(-F.col("reach"), F.xxhash64("node"))
    leaders = staged(met.join(reach, "node").groupBy("band").agg(F.min(F.struct(widest, "node", "n", *_TRAITS)).alias("l"))
                     .select("band", "l.node", "l.n", *(f"l.{t}" for t in _TRAITS)), "leaders")

    def against(placed: DataFrame, one: DataFrame) -> DataFrame:
        """Links between the members of each band and one of them, where these are still apart."""
        one = one.select("band", *(F.col(c).alias(f"{c}_b") for c in ("node", "n", "part", *_TRAITS)))
        return verified(placed.join(one, "band").where(close & (F.col("part") != F.col("part_b"))))

    def parts(labels: DataFrame) -> DataFrame:
        return staged(met.join(labels, "node", "left").withColumn("part", F.coalesce("component", "node")).drop("component"), "placed")

    links = against(met.withColumn("part", F.col("node")), leaders.withColumn("part", F.col("node")))
    placed = parts(components(links))
    any_member = (placed.groupBy("band").agg(F.min(F.struct(F.xxhash64("band", "node"), "node", "n", "part", *_TRAITS)).alias("l"))
                  .select("band", "l.*"))
    links = links.union(against(placed, any_member))
    placed = parts(components(links))
    split = (placed.groupBy("band").agg(F.min("part").alias("x"), F.max("part").alias("y"))
             .where("x < y").select("band").join(leaders.select("band", F.col("node").alias("leader")), "band"))
    family = placed.where("members > 2").join(split, "band").where("node != leader").select("node", "part", "leader").distinct()
    labels = components(links.union(verified(_same_differences(family, texts, words, percent))))
    groups = nodes.join(labels, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    return (signed.select("doc_id", *same).join(groups, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.equal_null("doc_id", "component_id")))
