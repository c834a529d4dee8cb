"""Ranked search against a plain rebuild that scores every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from basketry.llm.lexical_search import resolve, search, term_counts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    n_docs, n_terms = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, c in held:
            m = 75 + 25 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if t in c)
            if score > 0:
                scored.append((-score, doc is None, doc or 0))
        out += [(item, r + 1, None if x[1] else x[2], -x[0]) for r, x in enumerate(sorted(scored)[:k])]
    return out


@pytest.fixture(scope="module")
def texts():
    """Made-up words with uneven frequencies, copies, and odd texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["ÉTÉ", "été", "漢字", "A1", "x" * 300]
    docs = [(i, " ".join(words[min(int(rng.expovariate(0.08)), 64)] for _ in range(rng.randint(1, 60)))) for i in range(700)]
    copies = [(1000 + i, docs[3][1]) for i in range(40)]
    return [*docs, *copies, (2000, None), (2001, ""), (2002, " .,\n"), (2003, "w1 " * 400_000), (None, docs[3][1]), docs[5]]


@pytest.mark.parametrize("part_bytes", [1_000_000, 60])
def test_search_equals_scoring_every_document(spark, texts, part_bytes):
    items = [(1, texts[3][1]), (2, "W1 w2, w2 w50"), (3, None), (4, "nowhere"), (5, "été\x00漢字-a1 " + "x" * 300), (None, "w9 w10")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, score int").repartition(5)
    found = search(docs, spark.createDataFrame(items, "item_id long, text string"), k=20, part_bytes=part_bytes)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain(texts, items, 20), key=str)


def test_empty_tables(spark, texts):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "w1")], "doc_id long, item_id long, text string")
    assert search(none, some).count() == search(some, none).count() == search(none, none).count() == 0


def test_long_texts_are_counted_in_pieces():
    text = ("Ab9 é-" * 400_000).encode()
    assert term_counts(text) == {b"ab9": 400_000, "é".encode(): 400_000}


def test_reading_stops_when_other_documents_score_higher():
    """Lists that refuse to be read beyond their first layer."""
    class Once(np.ndarray):
        def __getitem__(self, key):
            assert not isinstance(key, slice) or key.start == 0
            return super().__getitem__(key)

    gains = np.arange(5000, 0, -1)
    found, _ = resolve([(np.arange(5000).view(Once), gains.view(Once))], 5000, 20, floor=6000)
    assert len(found) == 0
    found, scores = resolve([(np.arange(5000), gains), (np.arange(5000), gains)], 5000, 20)
    assert found[:20].tolist() == list(range(20)) and scores[0] == 10_000
