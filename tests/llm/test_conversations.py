"""Repair of conversations against trying out all edits."""

import hashlib
import itertools
import random
import re

import pytest

from basketry.llm.conversations import cheapest_edits, diagnose, repair_report, repaired_turns

SOUND = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, audit int"
EMPTY = hashlib.sha256(b"").hexdigest()


def plain(signature):
    """Cost and audit by trying every edit of every turn, with up to two new turns in each place."""
    news = [("", "", 0), ("u", "I", 5), ("a", "I", 5), ("ua", "II", 10), ("au", "II", 10)]
    found = []
    edits = []
    for symbol in signature:
        extra = 5 if symbol.isupper() else 0
        edits.append([("", "D", 2)] + ([] if symbol == "x" else [(symbol.lower(), "K", extra), ("u", "R", 1 + extra), ("a", "R", 1 + extra)]))
    steps = [news, *(x for e in edits for x in (e, news))]
    for chosen in itertools.product(*steps):
        if SOUND.fullmatch("".join(c[0] for c in chosen)):
            found.append((sum(c[2] for c in chosen), "".join(c[1] for c in chosen)))
    return min(found)


def test_edits_are_the_cheapest_and_least(spark):
    words = ["".join(w) for n in range(3) for w in itertools.product("suaoxSUAO", repeat=n)]
    words += ["".join(w) for w in random.Random(1).sample(list(itertools.product("suaoxSUAO", repeat=3)), 60)]
    rows = cheapest_edits(spark.createDataFrame([(w,) for w in words * 2], "signature string")).collect()
    assert {r.signature: (r.cost, r.audit) for r in rows} == {w: plain(w) for w in words}
    assert len(rows) == len(words)


@pytest.fixture(scope="module")
def turns(spark):
    """Conversations made up for the test: sound, each fault, unnumbered and repeated turns, nulls, no id."""
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
            (2, 5, "system", "Be kind. "), (2, 7, "user", "Why?"), (2, 8, "user", "Why?"), (2, 9, "assistant", "So\n\t"), (2, 12, "assistant", "Yes."),
            (3, None, "user", "A."), (3, 2, None, None), (3, 2, "tool", "B."), (3, 2, "tool", "B."),
            (None, 1, "user", "C."), (None, 2, "", "D?\v")]
    return spark.createDataFrame([(*r, 7) for r in rows], SCHEMA).repartition(3)


def test_report(spark, turns):
    report = repair_report(turns, spark.createDataFrame([(1,), (4,), (4,)], "conv_id long"))
    assert report.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    rows = {r[0]: tuple(r)[1:] for r in report.collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows == {
        1: (0, 0, 0, 0, 0, 0, "KK", sha("user:Hi.\nassistant:Hello!")),
        2: (3, 0, 1, 1, 2, 4, "KKDDK", sha("system:Be kind. \nuser:Why?\nassistant:Yes.")),
        3: (0, 1, 1, 0, 3, 5, "KDRD", sha("user:A.\nassistant:B.")),
        4: (0, 0, 0, 0, 0, 0, "", EMPTY),
        None: (0, 0, 0, 0, 1, 1, "KR", sha("user:C.\nassistant:D?\v"))}


def test_repaired_turns(turns):
    rows = sorted(map(tuple, repaired_turns(turns, diagnose(turns)).where("conv_id = 3").collect()))
    assert rows == [(3, 0, "user", "A."), (3, 1, "assistant", "B.")]


def test_long_conversation_and_empty_table(spark):
    long = spark.range(60_001).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text", "0 audit")
    row = repair_report(long).first()
    assert (row.cost, row.audit) == (2, "K" * 60_000 + "D")
    assert repair_report(long.limit(0)).count() == 0
