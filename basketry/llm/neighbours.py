"""Nearest neighbours by inner product through multiprobe p-stable hashing.

Vectors get one more component that makes them equally long, so that the largest
inner product is the smallest distance.  Vectors of similar length share a hash
table, so that a few long ones don't push all others together.  A table cuts a
few random projections into cells.  A query visits the cells nearest to it until
it has met some vectors, and then those that may hold one nearer than the best
of these.  Only vectors in visited cells are multiplied with the query, cell by
cell for all queries that visit it; the best are ranked by the exact inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS, WIDTH = 6, 3.0  # width of a cell in standard deviations of the projected vectors
FIRST = 16  # one of so many vectors is met before a query knows how far to go
REACH = 1.1  # cells farther away than this many times a squared distance's mean share in the projections are left out
_GROUPS = 64  # of columns, to find a bound for the k-th best score
_AT_ONCE = 400  # queries


class Cells:
    """A hash table over vectors of similar length; ``order`` lists them cell by cell."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        longest = np.abs(vectors).max()
        scaled = vectors / longest  # so that no square overflows
        lengths = np.linalg.norm(scaled, axis=1)
        x = np.column_stack([scaled / lengths.max(), np.sqrt(np.maximum(0, 1 - (lengths / lengths.max()) ** 2))])
        self.axes = np.linalg.qr(rng.normal(size=(x.shape[1], PROJECTIONS)))[0]
        places = x @ self.axes
        self.width = WIDTH * np.maximum(places.std(axis=0), 1e-9)
        self.shift = rng.uniform(0, 1, places.shape[1])
        cells, own = np.unique(np.floor(places / self.width + self.shift), axis=0, return_inverse=True)
        self.order = np.argsort(own.ravel(), kind="stable")
        self.ends = np.cumsum(np.bincount(own.ravel()))
        self.low = (cells - self.shift) * self.width
        self.vectors = x[self.order, :-1].astype(np.float32)
        self.reach = min(1.0, REACH * places.shape[1] / x.shape[1])

    def scores(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Scaled inner products of unit vectors (rows) with the vectors they meet, in ``order``; -inf for all others.

        Each query meets at least ``k`` vectors, or all.  Columns are filled up to a multiple of ``_GROUPS``.
        """
        places = queries @ self.axes[:-1]
        gap = np.zeros((len(queries), len(self.low)))  # squared distance to each cell
        for place, low, width in zip(places.T, self.low.T, self.width):
            gap += np.maximum(0, np.maximum(low - place[:, None], place[:, None] - low - width)) ** 2
        sizes = np.diff(self.ends, prepend=0)
        near = np.argsort(gap, axis=1, kind="stable")
        before = np.cumsum(sizes[near], axis=1) - sizes[near]
        first = np.empty(gap.shape, bool)
        np.put_along_axis(first, near, before < max(k, self.ends[-1] // FIRST), axis=1)
        out = np.full((len(queries), -(-int(self.ends[-1]) // _GROUPS) * _GROUPS), -np.inf, np.float32)
        small = queries.astype(np.float32)
        self._multiply(small, first, out)
        farthest = 2 - 2 * np.maximum(at_least(out, k), -1)  # squared distance of the k-th best so far, or more
        self._multiply(small, ~first & (gap <= self.reach * farthest[:, None]), out)
        return out

    def _multiply(self, queries: np.ndarray, visits: np.ndarray, out: np.ndarray) -> None:
        for start, end, who in zip(self.ends - np.diff(self.ends, prepend=0), self.ends, visits.T):
            rows = np.flatnonzero(who)
            if len(rows):
                out[rows, start:end] = queries[rows] @ self.vectors[start:end].T


def at_least(scores: np.ndarray, k: int) -> np.ndarray:
    """For each row a bound that at least ``k`` of its scores reach, close to the k-th best."""
    best = scores.reshape(len(scores), _GROUPS, -1).max(axis=1)
    if best.shape[1] < 2 * k:
        best = scores
    return np.partition(best, -k, axis=1)[:, -k] if best.shape[1] >= k else np.full(len(scores), -np.inf, np.float32)


def _nearest(k: int):
    """The k nearest vectors of one block for each query of another."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            width = len(right["vector"][0])
            (q_ids, queries), (ids, vectors) = (
                (np.asarray(t["vec_id"]), np.asarray(t["vector"].combine_chunks().flatten(), float).reshape(-1, width)) for t in (left, right))
            largest = np.abs(vectors).max(axis=1)
            lengths = np.frexp(largest)[1] + np.frexp(np.linalg.norm(vectors / largest[:, None], axis=1))[1]
            # Each range of lengths ends at about twice the length at which it begins.
            tables = [(at[cells.order], cells) for at in (np.flatnonzero(lengths == x) for x in np.unique(lengths)) for cells in [Cells(vectors[at])]]
            for i in range(0, len(q_ids), _AT_ONCE):
                part = queries[i:i + _AT_ONCE]
                units = part / np.abs(part).max(axis=1, keepdims=True)
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                met = []
                for at, cells in tables:
                    scores = cells.scores(units, k + 1)  # one more than k, as a query may meet itself
                    least = np.maximum(at_least(scores, k + 1) - 1e-5, -2)  # more than single precision can be wrong
                    met.append([at[np.flatnonzero(row >= x)] for row, x in zip(scores, least)])
                for q_id, query, *some in zip(q_ids[i:i + _AT_ONCE], part, *met):
                    at = np.concatenate(some)
                    at = at[ids[at] != q_id]
                    exact = (vectors[at] * query).sum(axis=1)  # the same sum for equal vectors, wherever they stand
                    best = np.lexsort((ids[at], -exact))[:k]
                    found.append((np.full(len(best), q_id), ids[at][best], exact[best]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0)] * 3
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "vec_id", "score"), columns,
                                                              (pa.int64(), pa.int64(), pa.float64()))})
    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, block: int = 25_000) -> DataFrame:
    """The k vectors with the largest inner product that each query finds: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and ``embedding``; a query doesn't find its own
    vec_id.  Embeddings that are null, zero or hold a null or non-finite
    component take no part, nor do those of another length than the longest.
    Ties go to the smaller vec_id.  Tables are compared in blocks of about
    ``block`` rows, so neither side must fit in one task, and each pair of
    blocks may be a task of its own.
    """
    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col("embedding")
        if rows.schema["embedding"].dataType.simpleString() != "array<float>":
            vector = vector.cast("array<double>")
        return (rows.select("vec_id", vector.alias("vector")).where("vec_id is not null and vector is not null")
                .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
                .where(F.exists("vector", lambda x: x != 0)))

    vectors, queries = usable(vectors), usable(queries)
    width, rows = vectors.agg(F.max(F.size("vector")), F.count("*")).first()
    same = F.size("vector") == F.lit(width or 0)
    vectors, queries = vectors.where(same), queries.where(same)
    right, left = max(1, round(rows / block)), max(1, round(queries.count() / block))

    def dealt(side: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        # A fixed number of partitions, since few bytes mean much work here.
        return (side.withColumn(own, F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(parts)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<bigint>")))
                .repartition(min(4 * left * right, 2000), "i", "j"))

    found = (dealt(queries, "i", left, "j", right).groupBy("i", "j")
             .cogroup(dealt(vectors, "j", right, "i", left).groupBy("i", "j"))
             .applyInArrow(_nearest(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
