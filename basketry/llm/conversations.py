"""Cheapest repair of conversations whose turns are missing, repeated, cut off or out of role.

A sound conversation is empty, or an optional system turn followed by pairs of
user and assistant turns.  What matters about a turn is one symbol: its role,
and whether it must go or is cut off.  A conversation is then a short word, its
signature, and conversations that end alike share the repair of that ending.
Signatures are minimised from the end into an acyclic automaton: one node for
each distinct ending, with the cheapest edits from there on for each state of
the grammar.  Sorting signatures by their reversed text brings shared endings
together, so a task computes each node once, for all conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.llm.staging import staged

_BLANKS = " \t\n\v\f\r"
_FAULTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]
_SIGNED = f"conv_id long, signature string, {', '.join(f'{c} long' for c in _FAULTS)}"
_REROLE, _DELETE, _INSERT, _CUT_OFF = 1, 2, 5, 5

# States of the grammar: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {"s": {_START: _SYSTEM}, "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}  # by a turn of the role that may follow
# A node has, by state, the cost from here on and the edits as linked pairs (initial, further edits).
_END = ((0, None), (2 * _INSERT, ("I", ("I", None))), (_INSERT, ("I", None)), (0, None))


def node(symbol: str, rest: tuple) -> tuple:
    """The automaton's node for ``symbol`` followed by the ending of node ``rest``.

    Symbols are x for a turn that must go, else the role's initial (s, u, a, or
    o for others), in upper case if the text is cut off.  Of equally cheap
    edits those with the least initials count.  Two choices always differ in
    their first initial, so that alone is compared.
    """
    role, extra = symbol.lower(), _CUT_OFF if symbol.isupper() else 0

    def edit(cost: int, initial: str, then: tuple) -> tuple:
        return cost + then[0], (initial, then[1])

    best = []
    for state in range(4):
        options = [edit(_DELETE, "D", rest[state])]
        if symbol != "x":
            options.append(edit(_REROLE + extra, "R", rest[_NEXT[state]]))
            if state in _AFTER.get(role, ()):
                options.append(edit(extra, "K", rest[_AFTER[role][state]]))
        best.append(min(options, key=lambda o: (o[0], o[1][0])))
    inserted = [edit(_INSERT, "I", best[_NEXT[_USER]]), edit(_INSERT, "I", best[_NEXT[_ASSISTANT]])]
    best[_USER], best[_ASSISTANT] = (min(o, key=lambda o: (o[0], o[1][0])) for o in zip(best[_USER:], inserted))
    for state in (_START, _SYSTEM):
        best[state] = min(best[state], edit(_INSERT, "I", best[_USER]), key=lambda o: (o[0], o[1][0]))
    return tuple(best)


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cheapest edits of each signature; they come reversed and in order, so the last one's nodes are at hand."""
    before, path = "", [_END]
    for batch in batches:
        costs, audits, endings = [], [], batch.column("ending").to_pylist()
        for ending in endings:
            shared = next((i for i, (a, b) in enumerate(zip(ending, before)) if a != b), min(len(ending), len(before)))
            del path[shared + 1:]
            for symbol in ending[shared:]:
                path.append(node(symbol, path[-1]))
            before, (cost, rest), initials = ending, path[-1][_START], []
            while rest:
                initial, rest = rest
                initials.append(initial)
            costs.append(cost)
            audits.append("".join(initials))
        yield pa.RecordBatch.from_arrays([pa.array(x[::-1] for x in endings), pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                                         names=["signature", "cost", "audit"])


def cheapest_edits(signatures: DataFrame) -> DataFrame:
    """signature, cost and audit (the edits' initials: Keep, Rerole, Delete, Insert) for each distinct ``signature``."""
    endings = signatures.select(F.reverse("signature").alias("ending")).distinct()
    return (endings.repartitionByRange("ending").sortWithinPartitions("ending")
            .mapInArrow(_audits, "signature string, cost long, audit string"))


def _turns(turns: DataFrame) -> DataFrame:
    """The columns that count, without nulls in role and text, and a digest to compare texts by."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.sha2(text, 256).alias("digest"))


def _symbol(blank: Column, duplicate: Column, truncated: Column) -> Column:
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return F.when(blank | duplicate, "x").when(truncated, F.upper(known)).otherwise(known)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signature and faults of each conversation, from its turns in order."""
    out = []
    for conv_id, turns in groupby(_rows(batches), itemgetter("conv_id")):
        symbols, faults, last, number, first, distinct = [], dict.fromkeys(_FAULTS, 0), None, None, None, 0
        for t in turns:
            if t["symbol"] is None:
                continue
            symbols.append(t["symbol"])
            if t["fault"]:
                faults[t["fault"]] += 1
            faults["illegal"] += last is not None and last + t["initial"] not in ("su", "ua", "au")
            last = t["initial"]
            if t["turn"] is not None and t["turn"] != number:
                number, distinct = t["turn"], distinct + 1
                first = number if first is None else first
        if distinct:
            faults["gaps"] = number - first + 1 - distinct
        out.append({"conv_id": conv_id, "signature": "".join(symbols)} | faults)
        if len(out) == 10_000:
            yield _batch(out, _SIGNED)
            out = []
    yield _batch(out, _SIGNED)


def _batch(rows: list[dict], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema([(n, kinds[k]) for n, k in (c.split() for c in schema.split(", "))]))


def diagnose(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Signature and faults of each conversation, and its cheapest repair.

    ``turns`` has conv_id, turn, role and text; a null role or text counts as
    one space.  Turns go by number, those without one first; turns of one
    number by role, then by a digest of the text.  A turn counts for its first
    fault: blank, duplicate (role and text came before in the conversation), or
    truncated (its last character that isn't white space is none of ``.!?``).
    ``gaps`` are numbers missing between the least and the greatest;
    ``illegal`` counts neighbours whose roles may not follow each other.

    Keeping a turn costs 0, another role 1, deleting it 2, an empty new turn 5;
    a turn that is cut off and stays costs 5 more.  Blank and repeated turns
    must go.  ``conversations`` may name further conv_ids: those without turns
    have no faults and need no edits.  A null conv_id is a conversation too.
    """
    rows = _turns(turns)
    solid = F.rtrim("text", F.lit(_BLANKS))
    blank, truncated = solid == "", ~F.right(solid, F.lit(1)).isin(".", "!", "?")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    marked = (rows.withColumns({"blank": blank, "truncated": truncated}).drop("text").withColumn("duplicate", again)
              .select("conv_id", "turn", "role", "digest", "duplicate", F.substring("role", 1, 1).alias("initial"),
                      F.when(F.col("blank"), "blank").when(F.col("duplicate"), "duplicate").when(F.col("truncated"), "truncated").alias("fault"),
                      _symbol(F.col("blank"), F.col("duplicate"), F.col("truncated")).alias("symbol")))
    if conversations is not None:
        marked = marked.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    order = ["conv_id", "turn", "role", "digest", "duplicate"]
    signed = staged(marked.repartition("conv_id").sortWithinPartitions(*order)
                    .select("conv_id", "turn", "initial", "fault", "symbol").mapInArrow(_sign, _SIGNED), "signatures")
    return (signed.join(cheapest_edits(signed), "signature")
            .select("conv_id", "signature", *_FAULTS, "cost", "audit"))


def _mended(turns: Iterator[dict], audit: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn once the edits are made."""
    last = None
    for initial in audit:
        own = None if initial == "I" else next(turns)
        if initial == "D":
            continue
        role = own["role"] if initial == "K" else "assistant" if last == "u" else "user"
        last = role[:1]
        yield role, own["text"] if own else ""


def _in_order(turns: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """Each conversation's diagnosis, then its turns."""
    heads = diagnosis.select("conv_id", *_FAULTS, "cost", "audit")
    return (_turns(turns).unionByName(heads, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest"))


def repaired_turns(turns: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place (from 0), role, text.  ``diagnosis`` comes from ``diagnose``."""
    schema = "conv_id long, place long, role string, text string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, held = [], 0
        for conv_id, rows in groupby(_rows(batches), itemgetter("conv_id")):
            for place, (role, text) in enumerate(_mended(rows, next(rows)["audit"])):
                out.append({"conv_id": conv_id, "place": place, "role": role, "text": text})
                held += len(text) + 100
                if held > 8_000_000:
                    yield _batch(out, schema)
                    out, held = [], 0
        yield _batch(out, schema)

    return _in_order(turns, diagnosis).select("conv_id", "role", "text", "audit").mapInArrow(run, schema)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, its faults, cost, audit, and the SHA-256 of the repaired one.

    The digest covers the repaired turns as ``role:text``, joined by line
    breaks.  A conversation's text passes through one task in order, as its
    digest needs, but is never held there as a whole.  See ``diagnose`` for the
    rest; empty tables give no rows.
    """
    schema = f"conv_id long, {', '.join(f'{c} long' for c in [*_FAULTS, 'cost'])}, audit string, repaired_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for _, rows in groupby(_rows(batches), itemgetter("conv_id")):
            head, digest = next(rows), hashlib.sha256()
            for place, (role, text) in enumerate(_mended(rows, head["audit"])):
                digest.update(f"{'\n' if place else ''}{role}:{text}".encode())
            out.append({k: v for k, v in head.items() if k not in ("role", "text")} | {"repaired_sha256": digest.hexdigest()})
            if len(out) == 10_000:
                yield _batch(out, schema)
                out = []
        yield _batch(out, schema)

    ordered = _in_order(turns, diagnose(turns, conversations))
    return ordered.select("conv_id", "role", "text", *_FAULTS, "cost", "audit").mapInArrow(run, schema)
