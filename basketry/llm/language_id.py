"""Language of whole texts: sparse multinomial logistic regression on character n-grams.

Features are TF-IDF weights of hashed n-grams of one to three characters within
words.  The weights are learned online with follow-the-regularised-leader under
an elastic-net penalty, which leaves most of them zero; a temperature fitted on
rows kept apart turns scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.hashing import as_text, ragged, slices
from basketry.llm.sampling import per_class

FEATURES = 2**14
UNKNOWN = "und"


def _grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of distinct words, three for each place in a word, and the offsets of each word's first.

    Places where a longer n-gram would leave the word hold ``FEATURES``.
    """
    joined = " " + " ".join(words.to_pylist()).lower() + " "
    code = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64)
    blank = code == 32
    grams = np.full((len(code), 3), FEATURES, np.int32)
    shift, spread = np.uint64(64 - FEATURES.bit_length() + 1), np.uint64(0x9E3779B97F4A7C15)
    two = code[:-1] << np.uint64(21) | code[1:]
    three = two[:-1] << np.uint64(21) | code[2:]
    grams[:, 0] = (code + np.uint64(1) << np.uint64(7)) * spread >> shift
    grams[:-1, 1] = two * spread >> shift
    grams[:-2, 2] = three * spread >> shift
    grams[blank, 0] = FEATURES
    grams[1:-1, 2][blank[2:]] = FEATURES
    return grams.ravel(), np.flatnonzero(blank) * 3


def vectors(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The features of each text and how often it has them."""
    chunks = pc.ascii_split_whitespace(texts)
    coded = chunks.flatten().dictionary_encode()
    codes, offsets = np.asarray(coded.indices), np.asarray(chunks.offsets, np.int64)
    grams, firsts = _grams(coded.dictionary) if len(coded.dictionary) else (codes, np.zeros(1, np.int64))
    sizes = np.diff(firsts)
    for a, b in zip(offsets[:-1] - offsets[0], offsets[1:] - offsets[0]):
        word = codes[a:b]
        found = np.bincount(grams[ragged(firsts[word], sizes[word])], minlength=FEATURES + 1)[:FEATURES]
        at = np.flatnonzero(found)
        yield at, found[at]


@dataclass
class LanguageModel:
    """Learned languages, inverse document frequencies, sparse weights and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def scores(self, at: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Unscaled scores of one text's languages."""
        x = (1 + np.log(times)) * self.idf[at]
        return x / max(np.linalg.norm(x), 1e-9) @ self.weights[at]

    def probabilities(self, at: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Calibrated probability of each language."""
        return _softmax(self.scores(at, times) / self.temperature)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _fit(model: LanguageModel, rows: list[tuple[np.ndarray, np.ndarray, int]], l1: float, l2: float,
         alpha: float = 0.5, beta: float = 1.0, epochs: int = 3) -> None:
    """Follow the regularised leader, one text at a time; every fifth text is left for the temperature, 1 if there is none."""
    z = np.zeros_like(model.weights)
    n = np.zeros_like(model.weights)
    order = np.random.default_rng(0)
    training = [r for i, r in enumerate(rows) if i % 5 != 4]
    for _ in range(epochs):
        for i in order.permutation(len(training)):
            at, times, label = training[i]
            x = (1 + np.log(times)) * model.idf[at]
            x /= max(np.linalg.norm(x), 1e-9)
            old_z, old_n = z[at], n[at]
            w = np.where(abs(old_z) > l1, (np.sign(old_z) * l1 - old_z) / ((beta + np.sqrt(old_n)) / alpha + l2), 0)
            error = _softmax(x @ w)
            error[label] -= 1
            g = x[:, None] * error
            n[at] = old_n + g * g
            z[at] = old_z + g - (np.sqrt(n[at]) - np.sqrt(old_n)) / alpha * w
    model.weights[:] = np.where(abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0)
    apart = rows[4::5]
    if not apart:
        return
    scores, labels = np.array([model.scores(a, t) for a, t, _ in apart]), np.array([y for *_, y in apart])
    model.temperature = min(np.geomspace(0.05, 5, 60), key=lambda t: -np.log(
        _softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean())


def fit_language_model(docs: DataFrame, training: Column, most_rows: int = 1000, l1: float = 0.02,
                       l2: float = 0.1) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of the rows where ``training`` holds and lang isn't null.

    Document frequencies come from all of those rows; the regression is fitted
    on about ``most_rows`` of them for each language.
    """
    rows = docs.where(training & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            texts = as_text(batch.column("text"))
            for a, b in slices(texts):
                for at, _ in vectors(texts.slice(a, b - a)):
                    seen[at] += 1
                total += b - a
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *at], pa.int32()), pa.array([total, *seen[at]], pa.int64())],
                                         names=["feature", "n"])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(vectors(as_text(batch.column("text"))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("lang").cast(pa.string()),
                 pa.array([a.astype("<i4").tobytes() for a, _ in found], pa.binary()),
                 pa.array([t.astype("<f4").tobytes() for _, t in found], pa.binary())], names=["doc_id", "lang", "at", "times"])

    counts = {r["feature"]: r["n"] for r in rows.select("text").mapInArrow(frequencies, "feature int, n long")
              .groupBy("feature").agg(F.sum("n").alias("n")).collect()}
    total = counts.pop(-1, 0)
    idf = np.full(FEATURES, np.log(1 + total) + 1)
    for feature, n in counts.items():
        idf[feature] = np.log((1 + total) / (1 + n)) + 1
    sample = (per_class(rows, "lang", "doc_id", most_rows)
              .mapInArrow(features, "doc_id long, lang string, at binary, times binary").orderBy("doc_id", "lang").collect())
    languages = sorted({r["lang"] for r in sample})
    model = LanguageModel(languages, idf, np.zeros((FEATURES, len(languages))))
    if languages:
        _fit(model, [(np.frombuffer(r["at"], "<i4"), np.frombuffer(r["times"], "<f4").astype(float), languages.index(r["lang"]))
                     for r in sample], l1, l2)
    return model


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language, from ``text`` alone.

    Texts that are null or hold no letter get ``und`` and score 0, as do all
    texts when nothing was learned.  Columns of these names are replaced; all
    others stay.
    """
    docs = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_text(batch.column("text"))
            letters = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
            for a, b in slices(texts):
                names, scores = [], []
                for i, (at, times) in enumerate(vectors(texts.slice(a, b - a)), a):
                    p = model.probabilities(at, times) if letters[i] and model.languages else np.zeros(1)
                    names.append(model.languages[p.argmax()] if letters[i] and model.languages else UNKNOWN)
                    scores.append(float(p.max()))
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                                 names=[*part.schema.names, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, lang_pred string, score double")
