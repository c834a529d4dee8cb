"""Token counts of whole texts, by the installed library of the vocabulary file.

Texts are encoded in batches of even size in bytes, and only lengths leave the
library.  Long texts are cut where no token can reach across.  Vocabularies that
drop white space allow a cut at every blank, so each distinct chunk between
blanks is encoded once for as long as it is remembered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from basketry.llm.hashing import as_text, slices

_BATCH_BYTES = 8_000_000
_LONG = 20_000
_REMEMBERED = 1_000_000
# A blank between two ASCII letters: every supported vocabulary starts a new word there.
_SAFE = regex.compile(r"(?<=[A-Za-z])(?= [A-Za-z])")


def encoder(vocabulary: bytes, library: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function giving the token counts of texts, and whether the vocabulary drops white space."""
    if library == "sentencepiece":
        pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        return lambda texts: [len(x) for x in pieces.encode(texts, num_threads=1)], False
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def lengths(texts: list[str]) -> list[int]:
        return [len(x.ids) for i in range(0, len(texts), 2000)
                for x in tokenizer.encode_batch_fast(texts[i:i + 2000], add_special_tokens=False)]

    return lengths, lengths([" \t\r\n\f\v ", "a  b"]) == [0, 2]


def cut(text: str, limit: int = _LONG) -> list[str]:
    """A text in parts of about ``limit`` characters, cut only before a blank between two letters."""
    parts, start = [], 0
    while len(text) - start > limit and (m := _SAFE.search(text, start + limit)):
        parts.append(text[start:m.start()])
        start = m.start()
    return [*parts, text[start:]]


def _whole(texts: pa.Array, lengths: Callable[[list[str]], list[int]], leading_blank: bool) -> np.ndarray:
    """Counts of texts whose white space matters."""
    parts = [cut(t) for t in texts.to_pylist()]
    flat = [p[1:] if i and leading_blank else p for x in parts for i, p in enumerate(x)]
    sizes = [len(x) for x in parts]
    return np.add.reduceat(lengths(flat), np.cumsum([0, *sizes[:-1]])) if sizes else np.empty(0, np.int64)


def _by_chunk(texts: pa.Array, lengths: Callable[[list[str]], list[int]], known: dict[str, int]) -> np.ndarray:
    """Counts of texts as sums over their chunks between blanks."""
    chunks = pc.ascii_split_whitespace(texts)
    coded = chunks.flatten().dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    if len(known) > _REMEMBERED:
        known.clear()
    new = [c for c in distinct if c not in known]
    known.update(zip(new, lengths(new)))
    counts = np.fromiter(map(known.__getitem__, distinct), np.int64, len(distinct))
    sums = np.concatenate([[0], np.cumsum(counts[np.asarray(coded.indices)])]) if distinct else np.zeros(1, np.int64)
    offsets = np.asarray(chunks.offsets, np.int64)
    return np.diff(sums[offsets - offsets[0]])


def count_tokens(docs: DataFrame, vocabulary: bytes, library: str = "tokenizers", limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every whole text, and whether its tokens exceed ``limit``.

    Takes columns ``doc_id`` and ``text`` and the vocabulary file's content for
    ``library`` (``tokenizers`` or ``sentencepiece``).  Returns one row per
    input row: doc_id, n_bytes, n_tokens, over_limit.  A null text is empty.
    No begin, end or other special tokens are added.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, drops_blanks = encoder(vocabulary, library)
        known: dict[str, int] = {}
        for batch in batches:
            texts = as_text(batch.column("text"))
            for a, b in slices(texts, _BATCH_BYTES):
                part = texts.slice(a, b - a)
                n = _by_chunk(part, lengths, known) if drops_blanks else _whole(part, lengths, library == "sentencepiece")
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a).cast(pa.int64()), pc.binary_length(part).cast(pa.int64()),
                     pa.array(n, pa.int64()), pa.array(n > limit)], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
