"""Likelihood of whole texts under a gated recurrent language model.

Words fall into classes by their ending, which factors the output: the network
reads the classes so far and gives the next word's class, and a softmax over the
logarithms of their counts gives the word within its class.  Words never seen in
training share the chance of words seen once, each by how likely its spelling
is, so the vocabulary is unbounded and random letters score low.  The state is
carried from window to window, so a text is scored to its end.

Word counts, spelling and the network's few thousand weights come from all
training texts.  Tasks learn side by side, each from its own texts, and their
weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.hashing import as_text, lower_case, mix, ragged, slices, words
from basketry.llm.staging import staged

CLASSES, HIDDEN, WINDOW = 64, 24, 32
PARALLEL, STEPS = 256, 128
CONTEXTS = 16_384  # of a letter: the three before it, folded
_END_HASH = np.uint64(0)
_BLOCK_BYTES = 12_000_000
_SLICE_BYTES = 500_000  # worked on at a time; arrays of numbers take many times the text's bytes


def word_classes(endings: np.ndarray) -> np.ndarray:
    """Class of a word, 1 to ``CLASSES`` - 1, by its last two bytes; 0 is the end of a text."""
    return (mix(endings.astype(np.uint64) + np.uint64(1)) % np.uint64(CLASSES - 1)).astype(np.int64) + 1


@dataclass
class Tokens:
    """Words of some texts with one end token after each text; ``offsets`` are those of the texts."""

    hashes: np.ndarray
    classes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    data: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Cut ``texts`` (from ``as_text``) into tokens, a few at a time."""
        parts = [cls._cut(texts.slice(a, b - a)) for a, b in slices(texts)]
        at = np.cumsum([[0, 0]] + [[len(p.hashes), len(p.data)] for p in parts], axis=0)
        joined = (np.concatenate(x) for x in zip(*(
            (p.hashes, p.classes, p.offsets[1:] + n, p.starts + size, p.lengths, p.data) for p, (n, size) in zip(parts, at))))
        hashes, classes, offsets, *rest = joined
        return cls(hashes, classes, np.concatenate([[0], offsets]), *rest)

    @classmethod
    def _cut(cls, texts: pa.Array) -> Tokens:
        hashes, starts, lengths, offsets, data = words(texts)
        data = lower_case(data)
        last = starts + lengths - 1
        endings = data[last].astype(np.int64) * 256 + np.where(lengths > 1, data[last - 1], 0)
        after = offsets[1:]
        return cls(np.insert(hashes, after, _END_HASH), np.insert(word_classes(endings), after, 0), offsets + np.arange(len(offsets)),
                   np.insert(starts, after, 0), np.insert(lengths, after, 0), data)

    def spelled(self, which: np.ndarray) -> bytes:
        """The tokens ``which`` one after the other, each with a blank behind it."""
        lengths = self.lengths[which]
        out = np.full(int(lengths.sum()) + len(which), 0x20, np.uint8)
        out[ragged(np.cumsum(lengths + 1) - lengths - 1, lengths)] = self.data[ragged(self.starts[which], lengths)]
        return out.tobytes()


def letters(spelled: bytes) -> np.ndarray:
    """For each letter of spelled words, and each blank behind one, its place in a table of contexts and bytes."""
    parts, start = [np.empty(0, np.int32)], 0
    while start < len(spelled):
        stop = spelled.find(b" ", start + _SLICE_BYTES) + 1 or len(spelled)
        here = np.frombuffer(spelled, np.uint8, stop - start, start).astype(np.int64)
        context, before = np.zeros_like(here), here
        for _ in range(3):
            before = np.concatenate([[0x20], before[:-1]])
            before = np.where(context % 256 == 0x20, 0x20, before)  # nothing from the word before
            context = context * 256 + before
        parts.append(((mix(context.view(np.uint64)) % np.uint64(CONTEXTS)).astype(np.int64) * 256 + here).astype(np.int32))
        start = stop
    return np.concatenate(parts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Network:
    """A gated recurrent unit over word classes with a softmax over the next class."""

    inputs: np.ndarray  # by class: what it adds to the reset, update and candidate gates
    state: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, counts: np.ndarray, seed: int = 0) -> Network:
        """Small random weights, on top of how often each class occurs."""
        rng = np.random.default_rng(seed)
        drawn = [rng.normal(0, 0.2, s).astype(np.float32) for s in ((CLASSES, 3 * HIDDEN), (HIDDEN, 3 * HIDDEN), (HIDDEN, CLASSES))]
        return cls(*drawn, np.log((counts + 0.5) / (counts + 0.5).sum()).astype(np.float32))

    def step(self, h: np.ndarray, previous: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state after a token of class ``previous``, and what learning needs of the way there."""
        x, u = self.inputs[previous], h @ self.state
        gates = _sigmoid(x[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
        r, z = gates[:, :HIDDEN], gates[:, HIDDEN:]
        n = np.tanh(x[:, 2 * HIDDEN:] + r * u[:, 2 * HIDDEN:])
        return n + z * (h - n), r, z, n, u[:, 2 * HIDDEN:]

    def probabilities(self, h: np.ndarray) -> np.ndarray:
        """Each next class's probability."""
        scores = h @ self.output
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def weights(self) -> list[np.ndarray]:
        """All arrays that learning changes."""
        return [self.inputs, self.state, self.output, self.bias]

    def learn(self, lines: Iterable[np.ndarray], rate: float = 0.03) -> None:
        """Backpropagation truncated to windows; each of ``lines`` has one row of classes for each parallel text, filled up with -1."""
        weights = self.weights()
        means, squares, turn = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for streams in lines:
            h, previous = np.zeros((len(streams), HIDDEN), np.float32), np.zeros(len(streams), np.int64)
            for start in range(0, streams.shape[1], WINDOW):
                targets, steps = streams[:, start:start + WINDOW].T, []
                for target in targets:
                    h = h * (previous > 0)[:, None]  # a new text starts afresh
                    after, *kept = self.step(h, previous)
                    steps.append((h, after, previous, *kept))
                    h, previous = after, target
                before, after, seen = (np.concatenate([s[i] for s in steps]) for i in range(3))
                target = targets.ravel()
                error = self.probabilities(after)
                error[np.arange(len(target)), target] -= 1
                error *= (target >= 0)[:, None] / np.float32((target >= 0).sum())
                ahead = (error @ self.output.T).reshape(len(steps), -1, HIDDEN)
                back, gates, inner = np.zeros_like(h), [], []
                for (state, _, last, r, z, n, u), own in zip(reversed(steps), ahead[::-1]):
                    back = back + own
                    dn = back * (1 - z) * (1 - n * n)
                    dz, dr = back * (state - n) * z * (1 - z), dn * u * r * (1 - r)
                    gates.append(np.concatenate([dr, dz, dn], axis=1))
                    inner.append(np.concatenate([dr, dz, dn * r], axis=1))
                    back = (back * z + inner[-1] @ self.state.T) * (last > 0)[:, None]
                chosen = np.zeros((len(seen), CLASSES), np.float32)
                chosen[np.arange(len(seen)), seen] = 1
                grads = [chosen.T @ np.concatenate(gates[::-1]), before.T @ np.concatenate(inner[::-1]), after.T @ error, error.sum(axis=0)]
                turn += 1
                for w, g, m, v in zip(weights, grads, means, squares):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.999**turn)) + 1e-8)

    def score(self, classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Sum of the logarithms (base 10) of each text's class probabilities, all texts side by side."""
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        first, sizes = offsets[:-1][order], sizes[order]
        h, previous = np.zeros((len(order), HIDDEN), np.float32), np.zeros(len(order), np.int64)
        total = np.zeros(len(order))
        for t in range(int(sizes.max(initial=0))):
            active = int(np.searchsorted(-sizes, -t, "left"))  # the longest texts come first
            h, previous = self.step(h[:active], previous[:active])[0], classes[first[:active] + t]
            total[:active] += np.log(np.maximum(self.probabilities(h)[np.arange(active), previous], 1e-30))
        out = np.empty(len(order))
        out[order] = total / np.log(10)
        return out


def _distinct(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sizes of some texts, the place of each token in the list of their distinct words, and that list.

    It has each word's hash, class, count in the texts that are ``known``,
    length with a blank, and all spellings.  Only a slice of the texts is held
    as tokens at a time.
    """
    parts, seen = [], 0
    for a, b in slices(texts, _SLICE_BYTES):
        found = Tokens.of(texts.slice(a, b - a))
        hashes, first, place = np.unique(found.hashes, return_index=True, return_inverse=True)
        sizes = np.diff(found.offsets)
        parts.append((sizes, (place + seen).astype("<i4"), hashes, found.classes[first].astype("u1"),
                      np.bincount(place, np.repeat(known[a:b], sizes), len(hashes)), found.lengths[first] + 1,
                      np.frombuffer(found.spelled(first), np.uint8)))
        seen += len(hashes)
    sizes, places, hashes, classes, counts, lengths, spelled = (np.concatenate(x) for x in zip(*parts))
    hashes, first, back = np.unique(hashes, return_index=True, return_inverse=True)
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(spelled)])
    return (sizes, back.astype("<i4")[places], hashes, classes[first], np.bincount(back, counts, len(hashes)),
            words.take(pa.array(first)).buffers()[2].to_pybytes())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in blocks, each with its own list of distinct words and their counts in training texts."""
    for batch in batches:
        texts = as_text(batch.column("text"))
        for a, b in slices(texts, _BLOCK_BYTES):
            known = ~np.asarray(batch.column("held_out").slice(a, b - a).to_numpy(zero_copy_only=False), bool)
            sizes, places, hashes, classes, counts, spelled = _distinct(texts.slice(a, b - a), known)
            packed = pa.compress(places.tobytes(), "zstd", asbytes=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.to_pylist()], t) for x, t in ((batch.column("doc_id").slice(a, b - a), pa.list_(pa.int64())),
                                                           (batch.column("held_out").slice(a, b - a), pa.list_(pa.bool_())))]
                + [pa.array([x], pa.binary()) for x in (sizes.astype("<i8").tobytes(), packed, hashes.astype("<u8").tobytes(),
                                                        classes.tobytes(), counts.astype("<i4").tobytes(), spelled)],
                names=["doc_ids", "held_out", "sizes", "places", "hashes", "classes", "counts", "spelled"])


def _sequence(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of a block's texts, and the place of each of their tokens in its list of distinct words."""
    sizes = np.frombuffer(block["sizes"], "<i8")
    return sizes, np.frombuffer(pa.decompress(block["places"], 4 * int(sizes.sum()), "zstd"), "<i4")


def _streams(block: dict) -> np.ndarray:
    """Classes of all tokens of a block's training texts, in parallel rows of equal length."""
    sizes, places = _sequence(block)
    line = np.frombuffer(block["classes"], "u1")[places[np.repeat(~np.array(block["held_out"], bool), sizes)]].astype(np.int64)
    rows = min(PARALLEL, max(1, len(line) // (STEPS * WINDOW)))
    # Rows differ by one token at most, so only their last column can hold a filler.
    parts = np.array_split(line, rows)
    return np.stack([np.append(p, [-1] * (len(parts[0]) - len(p))) for p in parts]).astype(np.int64)


def _fit(blocks: DataFrame, counts: np.ndarray) -> Network:
    """Fit the network on every token of the training texts in ``blocks``, starting from the counts of the classes."""
    network = Network.new(counts)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = Network(*(w.copy() for w in network.weights())), 0

        def lines() -> Iterator[np.ndarray]:
            nonlocal seen
            for batch in batches:
                for i in range(len(batch)):
                    streams = _streams(batch.slice(i, 1).to_pylist()[0])
                    seen += int((streams >= 0).sum())
                    if streams.size:
                        yield streams

        own.learn(lines())
        if seen:
            flat = np.concatenate([w.ravel() for w in own.weights()]).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat * seen),
                                              pa.array(np.full(len(flat), seen))], names=["place", "total", "n"])

    found = (blocks.select("held_out", "sizes", "places", "classes").mapInArrow(learn, "place int, total double, n long")
             .groupBy("place").agg((F.sum("total") / F.sum("n")).alias("mean")).orderBy("place").collect())
    if found:
        flat, at = np.array([r["mean"] for r in found], np.float32), 0
        for w in network.weights():
            w[...] = flat[at:at + w.size].reshape(w.shape)
            at += w.size
    return network


def _spelling(blocks: DataFrame) -> np.ndarray:
    """Log10 probability of each letter after those before it, in the distinct training words of all blocks."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(CONTEXTS * 256, np.int64)
        for batch in batches:
            for spelled, counts in zip(batch.column("spelled").to_pylist(), batch.column("counts").to_pylist()):
                places, known = letters(spelled), np.frombuffer(counts, "<i4") > 0
                word = np.cumsum(places % 256 == 0x20) - (places % 256 == 0x20)
                seen += np.bincount(places[known[word]], minlength=len(seen))
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(seen[at])], names=["place", "n"])

    rows = (blocks.select("spelled", "counts").mapInArrow(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow())
    table = np.zeros(CONTEXTS * 256)
    table[np.asarray(rows["place"])] = np.asarray(rows["n"])
    table = table.reshape(CONTEXTS, 256)
    alone = (table.sum(axis=0) + 0.02) / (table.sum() + 0.02 * 256)
    kinds = (table > 0).sum(axis=1, keepdims=True) + 1  # the more letters follow a context, the likelier is another one
    return np.log10((table + kinds * alone) / (table.sum(axis=1, keepdims=True) + kinds)).astype(np.float32).ravel()


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each block as rows."""
    for batch in batches:
        for block, hashes, classes, counts in zip(*(batch.column(c).to_pylist() for c in ("block", "hashes", "classes", "counts"))):
            h = np.frombuffer(hashes, "<i8")
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(h), block)), pa.array(np.arange(len(h), dtype=np.int32)), pa.array(h),
                 pa.array(np.frombuffer(classes, "u1").astype(np.int32)), pa.array(np.frombuffer(counts, "<i4"))],
                names=["block", "place", "hash", "class", "n"])


def score_documents(docs: DataFrame) -> DataFrame:
    """Length and likelihood of every whole text, learning from rows whose ``held_out`` is false.

    Takes doc_id, text (null counts as empty) and held_out (null counts as
    true).  Returns doc_id, held_out, n_tokens (words and one end), n_known
    (those seen in training), train_tokens, base_score (log10 probability from
    smoothed word counts alone) and score (the model's).  Words are compared
    by 64-bit hashes.
    """
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(True)).alias("held_out"))
    blocks = staged(docs.mapInArrow(_blocks, "doc_ids array<long>, held_out array<boolean>, sizes binary, places binary, "
                                             "hashes binary, classes binary, counts binary, spelled binary")
                    .withColumn("block", F.monotonically_increasing_id()), "blocks")
    listed = (blocks.select("block", "hashes", "classes", "counts")
              .mapInArrow(_listed, "block long, place int, hash long, class int, n int"))
    vocabulary = staged(listed.where("n > 0").groupBy("hash").agg(F.sum("n").alias("c"), F.first("class").alias("class")), "vocabulary")
    shares = np.zeros((3, CLASSES))  # tokens, words and words seen once, by class
    for r in vocabulary.groupBy("class").agg(F.sum("c"), F.count("*"), F.count_if(F.col("c") == 1)).collect():
        shares[:, r[0]] = r[1:]
    n, v = int(shares[0].sum()), int(shares[1].sum())
    unseen = np.minimum((shares[2] + 0.5) / (shares[0] + 1), 0.99)
    kinds = np.log10((shares[1] + 0.5) / (shares[1] + 0.5).sum())  # a class's share of all spellings
    network, spelling = _fit(blocks, shares[0]), _spelling(blocks)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        c = np.zeros(len(row["classes"]))
        c[np.asarray(right["place"])] = np.asarray(right["c"])
        of = np.frombuffer(row["classes"], "u1").astype(np.int64)
        letter = letters(row["spelled"])
        word = np.flatnonzero(letter % 256 == 0x20)
        spelled = np.add.reduceat(spelling[letter], np.concatenate([[0], word[:-1] + 1])) if len(word) else np.empty(0)
        within = np.where(c > 0, np.log10(np.maximum(c, 1) / np.maximum(shares[0][of], 1) * (1 - unseen[of])),
                          np.log10(unseen[of]) + np.where(of > 0, np.minimum(spelled - kinds[of], 0), 0))
        base = np.log10((c + 0.1) / (n + 0.1 * (v + 1)))
        sizes, places = _sequence(row)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        sums = [np.add.reduceat(x[places], offsets[:-1]) for x in (c > 0, base, within)] if len(sizes) else [np.empty(0)] * 3
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array(row["held_out"], pa.bool_()),
            "n_tokens": pa.array(sizes), "n_known": pa.array(sums[0].astype(np.int64)), "train_tokens": pa.array(np.full(len(sizes), n)),
            "base_score": pa.array(sums[1]), "score": pa.array(sums[2] + network.score(of[places], offsets))})

    found = listed.select("block", "place", "hash").join(vocabulary.select("hash", "c"), "hash").select("block", "place", "c")
    return (blocks.drop("hashes", "counts").groupBy("block").cogroup(found.groupBy("block"))
            .applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                 "base_score double, score double"))
