"""URLs judged by a list of hosts and path beginnings, of any length.

A blocked Bloom filter of the listed addresses, never larger than a fixed size,
goes to every task.  It tests each address that could cover a URL and passes on
the few that may be listed.  An exact join with the list then removes the false
positives, so the filter's size changes the work but not the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.hashing import mix
from basketry.llm.staging import staged

_WORDS = 8  # 64-bit words in a block; a key sets one bit in each
_BITS_PER_KEY = 16
_ODD = mix(np.arange(1, _WORDS + 1, dtype=np.uint64)) | np.uint64(1)  # unrelated, so that the bits are too
_NAMES = [f"w{i}" for i in range(_WORDS)]


def _places(hashes: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash, and its bit in each of the block's words."""
    hashes = hashes.view(np.uint64)
    bits = np.uint64(1) << (hashes[:, None] * _ODD >> np.uint64(58))
    return (hashes % np.uint64(n_blocks)).astype(np.int64), bits


def bloom_filter(hashes: DataFrame, most_bytes: int = 16_000_000) -> np.ndarray:
    """Blocks of bits for a column of hashes named ``hash``: 16 bits for each, ``most_bytes`` in all at most."""
    n_blocks = max(1, min(most_bytes // (8 * _WORDS), hashes.count() * _BITS_PER_KEY // (64 * _WORDS) + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, bits = _places(np.asarray(batch.column("hash")), n_blocks)
            yield pa.RecordBatch.from_arrays([pa.array(blocks), *(pa.array(b) for b in bits.view(np.int64).T)], names=["block", *_NAMES])

    rows = (hashes.mapInArrow(run, f"block long, {', '.join(f'{w} long' for w in _NAMES)}")
            .groupBy("block").agg(*(F.bit_or(w).alias(w) for w in _NAMES)).toArrow())
    blocks = np.zeros((n_blocks, _WORDS), np.uint64)
    for i, w in enumerate(_NAMES):
        blocks[np.asarray(rows["block"]), i] = np.asarray(rows[w]).view(np.uint64)
    return blocks


def may_hold(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the filter; never false for one that is."""
    places, bits = _places(hashes, len(blocks))
    return (blocks[places] & bits == bits).all(axis=1)


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _canonical(rules: DataFrame) -> DataFrame:
    """Rules by address: host in lower case, then path.  Of one address listed both ways, 'allow' counts."""
    host = F.regexp_extract("rule", r"^[^/]*", 0)
    address = F.concat(_lower(host), F.expr("substring(rule, length(regexp_extract(rule, '^[^/]*', 0)) + 1)"))
    return (rules.where("rule is not null and verdict is not null")
            .groupBy(address.alias("address")).agg(F.min("verdict").alias("listed"))
            .withColumn("path_length", F.length("address") - F.length(F.regexp_extract("address", r"^[^/]*", 0))))


def _may_be_listed(blocks: np.ndarray):
    """Replace each row's addresses by the positions of those that the filter passes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("hashes")
            passed = may_hold(blocks, np.asarray(hashes.flatten()))
            ends = np.asarray(hashes.offsets) - hashes.offsets[0].as_py()
            at = (np.arange(len(passed)) - np.repeat(ends[:-1], np.diff(ends)))[passed]
            ends = pa.array(np.concatenate([[0], np.cumsum(passed)])[ends], pa.int32())
            kept = [batch.column(i) for i, n in enumerate(batch.schema.names) if n != "hashes"]
            yield pa.RecordBatch.from_arrays([*kept, pa.ListArray.from_arrays(ends, pa.array(at, pa.int32()))],
                                             names=[*(n for n in batch.schema.names if n != "hashes"), "hits"])
    return run


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", filter_bytes: int = 16_000_000) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict.

    ``pages`` has page_id and url; other columns are ignored.  The host lies
    between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in
    lower case; the path goes on to ``?`` or ``#``.  Both are empty for a null
    url or one without ``://``.

    ``rules`` has rule (a host and the beginning of a path, such as
    ``example.com/de/``) and verdict ('allow' or 'block').  A rule covers its
    host and all hosts below it.  The longest that covers a URL wins, by
    characters; of two as long, the one with the longer host.  An address listed with both
    verdicts is allowed; rules with a null are ignored.  URLs that no rule
    covers get a null rule and ``otherwise``.  Repeated pages give repeated rows.
    """
    listed = staged(_canonical(rules), "rules")
    blocks = bloom_filter(listed.select(F.xxhash64("address").alias("hash")), filter_bytes)
    lengths = F.array(*(F.lit(r["path_length"]) for r in listed.select("path_length").distinct().collect())).cast("array<int>")

    host = _lower(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1))
    path = F.regexp_extract("url", r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    labels = F.split("host", r"\.", -1)
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter(lengths, lambda n: n <= F.length("path"))
    addresses = F.flatten(F.transform(hosts, lambda h: F.transform(fitting, lambda n: F.concat(h, F.substring(F.col("path"), F.lit(1), n)))))
    urls = pages.select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    tested = staged(urls.withColumn("hashes", F.transform(addresses, lambda a: F.xxhash64(a)))
                    .mapInArrow(_may_be_listed(blocks), "page_id long, host string, path string, hits array<int>")
                    .withColumn("row", F.monotonically_increasing_id()), "urls")

    hit = (tested.where(F.size("hits") > 0).select("row", "page_id", "host", "path", F.explode("hits").alias("hit"))
           .withColumn("address", F.get(addresses, F.col("hit"))))
    won = F.max(F.when(F.col("listed").isNotNull(), F.struct(
        F.length("address").alias("length"), (-F.col("path_length")).alias("host_first"), F.col("address").alias("rule"), "listed")))
    covered = (hit.join(listed, "address", "left").groupBy("row")
               .agg(F.first("page_id").alias("page_id"), F.first("host").alias("host"), F.first("path").alias("path"), won.alias("won"))
               .select("page_id", "host", "path", F.col("won.rule").alias("rule"), F.coalesce("won.listed", F.lit(otherwise)).alias("verdict")))
    free = tested.where(F.size("hits") == 0).select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"),
                                                    F.lit(otherwise).alias("verdict"))
    return free.union(covered)
