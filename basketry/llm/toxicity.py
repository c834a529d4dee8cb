"""Toxicity of whole texts from a weighted lexicon.

Look-alike letters and digits are folded to plain letters, then one
Aho-Corasick automaton finds all lexicon entries.  Entries are words or beginnings
of words; a word counts with its heaviest entry, unless it stands in an exception
phrase.  The sum is set against the text's length and turned into a probability.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.hashing import as_text, slices
from basketry.llm.sampling import per_class

# Cyrillic and Greek letters that look like Latin ones, and digits written for letters.
_ALIKE = str.maketrans("авекмнорстухіјѕԁαβεικνορτυχγ" + "013457", "abekmhopctyxijsdabeikvoptuxy" + "oieast")
_SIGNS = regex.compile(r"(?<=\p{L})[@$!](?=\p{L})")
_MARKS = regex.compile(r"\p{M}+")
_NOT_WORD = regex.compile(r"[^\p{L}]+")


def fold(text: str) -> str:
    """A text's words in lower case, each after one space, with look-alikes as plain letters and accents dropped."""
    text = text.lower()
    if not text.isascii():
        text = _MARKS.sub("", unicodedata.normalize("NFKD", text))
    if "@" in text or "$" in text or "!" in text:
        text = _SIGNS.sub(lambda m: {"@": "a", "$": "s", "!": "i"}[m[0]], text)
    return f" {_NOT_WORD.sub(' ', text.translate(_ALIKE))} ".replace("  ", " ")


@dataclass
class ToxicityModel:
    """Weights of entries (`` word `` or `` begin``), phrases that are harmless, and the final regression."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    coefficients: np.ndarray = field(default_factory=lambda: np.array([-3.0, 1.0, 1.0]))

    def automaton(self) -> ahocorasick.Automaton:
        """All entries and exceptions in one automaton."""
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        if len(found):
            found.make_automaton()
        return found


def measure(text: str, automaton: ahocorasick.Automaton) -> tuple[float, float]:
    """What the regression sees of a text: weight of its words, and the same against its length."""
    folded = fold(text)
    words: dict[int, float] = {}
    harmless = []
    if len(automaton):
        for end, (size, weight) in automaton.iter(folded):
            if weight is None:
                harmless.append((end - size + 1, end))
            else:
                words[end - size + 1] = max(weight, words.get(end - size + 1, 0.0))
    total = sum(w for at, w in words.items() if not any(a <= at < b for a, b in harmless))
    return float(np.log1p(total)), total / np.sqrt(folded.count(" "))


def _entries(text: str) -> set[str]:
    """Words of a text and their beginnings of four to eight letters, as lexicon entries."""
    return {e for w in set(fold(text).split()) for e in (f" {w} ", *(f" {w[:n]}" for n in range(4, min(len(w), 9))))}


def _features(batches: Iterator[pa.RecordBatch], automaton: ahocorasick.Automaton) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        texts = as_text(batch.column("text"))
        for a, b in slices(texts):
            yield batch.slice(a, b - a), np.array([measure(t, automaton) for t in texts.slice(a, b - a).to_pylist()]).reshape(-1, 2)


def _regression(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method; a ridge penalty and short steps keep it finite where classes part cleanly."""
    middle = np.average(x, axis=0, weights=weight)
    spread = np.sqrt(np.average((x - middle) ** 2, axis=0, weights=weight)) + 1e-9
    x = np.column_stack([np.ones(len(x)), (x - middle) / spread])
    b = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(len(b))
        step = np.linalg.solve(curve, x.T @ (weight * (y - p)) - b)
        b += step / max(1.0, abs(step).max())
    return np.array([b[0] - (b[1:] * middle / spread).sum(), *(b[1:] / spread)])


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, training: Column, most_rows: int = 5000,
                       most_entries: int = 5000, exceptions: frozenset[str] = frozenset()) -> ToxicityModel:
    """Learn lexicon, weights and regression from ``labels`` (doc_id, toxic) of rows where ``training`` holds.

    About ``most_rows`` labelled documents of each class take part, and the
    ``most_entries`` heaviest entries are kept.  An entry's weight is the
    logarithm of how much more often toxic documents have it.  In the regression
    each document counts for all that it stands for, so that the classes keep
    their true shares.
    """
    labelled = labels.where(training & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = per_class(labelled, "toxic", "doc_id", most_rows)
    # At most about 2 * most_rows ids and labels, whatever the size of the tables.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "weight", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for toxic, text in zip(batch.column("toxic").to_pylist(), as_text(batch.column("text")).to_pylist()):
                seen[int(bool(toxic))].update(_entries(text))
                seen[int(bool(toxic))][""] += 1
            names = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([seen[1][x] for x in names], pa.int64()),
                                              pa.array([seen[0][x] for x in names], pa.int64())], names=["entry", "bad", "good"])

    counts = (sample.mapInArrow(count, "entry string, bad long, good long").groupBy("entry")
              .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).where("entry = '' or bad >= 3 and bad > 0.05 * good"))
    counts = counts.persist()
    rows = counts.where("entry = ''").collect()
    if not rows or not rows[0]["bad"]:
        counts.unpersist()
        return ToxicityModel({}, exceptions)
    bad, good = rows[0]["bad"], rows[0]["good"]
    odds = F.log(((F.col("bad") + 0.1) / (bad + 0.2)) / ((F.col("good") + 0.1) / (good + 0.2)))
    heavy = (counts.where("entry != ''").select("entry", odds.alias("weight"), (odds * F.sqrt("bad")).alias("worth"))
             .where("weight > 1.5").orderBy(F.desc("worth"), "entry").limit(most_entries).collect())
    counts.unpersist()
    model = ToxicityModel({r["entry"]: r["weight"] for r in heavy}, exceptions)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _features(batches, model.automaton()):
            yield pa.RecordBatch.from_arrays([part.column("toxic"), part.column("weight"), *(pa.array(c) for c in x.T)],
                                             names=["toxic", "weight", "a", "b"])

    seen = np.array(sample.mapInArrow(measured, "toxic int, weight double, a double, b double").collect(), float)
    if len(set(seen[:, 0])) == 2:
        model.coefficients = _regression(seen[:, 2:], seen[:, 0], seen[:, 1])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 up) from ``text`` alone.

    A null text counts as empty and, like any text without a lexicon entry,
    gets a low score.  Columns of these names are replaced; all others stay.
    """
    docs = docs.drop("score", "predicted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _features(batches, model.automaton()):
            p = 1 / (1 + np.exp(-np.clip(model.coefficients[0] + x @ model.coefficients[1:], -30, 30)))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(p), pa.array((p >= 0.5).astype(np.int32))],
                                             names=[*part.schema.names, "score", "predicted"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, score double, predicted int")
