"""Byte-pair encoding and decoding of whole texts with a word-level vocabulary file.

Each distinct word is split by greedy longest match first.  A split is the one
that merging gives exactly when every two neighbouring tokens would stay apart
if only their own text were merged; these checks run on arrays of neighbours.  Only words that fail one are merged step by step.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from basketry.llm.hashing import as_text, ragged, slices

_END = "Ā"  # stands for the end-of-word mark; vocabulary bytes are the characters 0-255
_GAP = "\x00"
_LEARNED_AT_ONCE = 20_000  # new words; bounds what a task holds while it encodes them


def _byte_characters() -> dict[str, str]:
    """The printable characters that byte-level vocabularies write for bytes, and the bytes they mean."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): chr(b) for b in shown} | {chr(256 + i): chr(b) for i, b in enumerate(hidden)}


class WordBpe:
    """Encoder and decoder for a tokenizer file that drops white space and marks word ends.

    ``remembered`` bounds how many distinct words are kept between calls; those
    met in few calls make room for new ones.
    """

    def __init__(self, vocabulary: str, remembered: int = 300_000):
        spec = json.loads(vocabulary)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        if not suffix or spec["decoder"] is not None:
            raise ValueError("this encoder takes vocabularies with an end-of-word mark and no decoder")
        tokenizer = Tokenizer.from_str(vocabulary)
        self.normalizer, self.model = tokenizer.normalizer, tokenizer.model
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        self.parts = regex.compile(f"{_GAP}|{pattern.replace('[^', '[^' + _GAP)}")
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.special_parts = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        meaning = _byte_characters()
        self.shown = {ord(b): c for c, b in meaning.items()}

        def plain(token: str) -> str:
            end = token.endswith(suffix)
            return "".join(meaning[c] for c in (token[:-len(suffix)] if end else token)) + _END * end

        self.vocabulary = {plain(t): i for t, i in model["vocab"].items() if t not in self.special}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        merges = [(plain(a), plain(b)) for a, b in pairs]
        size = max([*model["vocab"].values(), *self.special.values()]) + 1
        self.tokens = [""] * size
        for t, i in self.vocabulary.items():
            self.tokens[i] = t
        self.lengths = np.array([len(t) for t in self.tokens])
        self.written = [b""] * size
        for t, i in [*model["vocab"].items(), *self.special.items()]:
            self.written[i] = t.encode()
        self.longest = ahocorasick.Automaton()
        for t, i in self.vocabulary.items():
            self.longest.add_word(t, i)
        self.longest.make_automaton()
        self._edges(merges)
        self.remembered = remembered
        self.known: dict[str, int] = {"": 0}
        self.starts, self.counts, self.ids = np.zeros(1, np.int64), np.zeros(1, np.int64), np.empty(0, np.int32)
        self.uses = np.zeros(1, np.int64)  # calls that met each word; older ones count less

    def _forget(self) -> None:
        """Keep only the half of the words that most calls met."""
        kept = np.concatenate([[0], 1 + np.sort(np.argsort(-self.uses[1:], kind="stable")[:self.remembered // 2])])
        names = list(self.known)
        self.known = {names[slot]: i for i, slot in enumerate(kept.tolist())}
        self.counts, starts = self.counts[kept], self.starts[kept]
        self.ids = self.ids[ragged(starts, self.counts)]
        self.starts, self.uses = np.cumsum(self.counts) - self.counts, self.uses[kept] // 2

    def merge(self, word: str) -> list[int]:
        """Ids of one word (its bytes as characters) by merging step by step."""
        return [t.id for t in self.model.tokenize(word.translate(self.shown))]

    def _edges(self, merges: list[tuple[str, str]]) -> None:
        """For each token, what stands at its left and right edge while it is being merged, and until which merge."""
        size, never = len(self.tokens), len(merges)
        made = np.full(size, never)
        inner = {-1: np.full(size, -1), 0: np.full(size, -1)}
        codes, ranks = [], []
        for rank, (a, b) in enumerate(merges):
            left, right, whole = self.vocabulary[a], self.vocabulary[b], self.vocabulary[a + b]
            codes.append(left * size + right)
            ranks.append(rank)
            if rank < made[whole]:
                made[whole], inner[0][whole], inner[-1][whole] = rank, left, right
        order = np.argsort(codes)
        self.pair_codes, self.pair_ranks = np.array(codes)[order], np.array(ranks)[order]
        self.edges = {}
        for side, below in inner.items():
            now, until = np.arange(size), np.full(size, never)
            self.edges[side] = []
            while (now >= 0).any():
                self.edges[side].append((now, until))
                now, until = np.where(now >= 0, below[now], -1), np.where(now >= 0, made[now], never)

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether two neighbouring tokens stay apart when their joined text is merged.

        They don't if some merge across their border comes before both parts
        at the border have gone into larger ones (of equal merges, the
        leftmost goes first).
        """
        size = len(self.tokens)
        codes, back = np.unique(left.astype(np.int64) * size + right, return_inverse=True)
        left, right = codes // size, codes % size
        fits = np.ones(len(codes), bool)
        for a, a_until in self.edges[-1]:
            some = np.flatnonzero(fits & (a[left] >= 0))
            if not len(some):
                break
            for b, b_until in self.edges[0]:
                some = some[b[right[some]] >= 0]
                if not len(some):
                    break
                pair = a[left[some]] * size + b[right[some]]
                at = np.minimum(np.searchsorted(self.pair_codes, pair), len(self.pair_codes) - 1)
                rank = self.pair_ranks[at]
                joins = (self.pair_codes[at] == pair) & (rank < a_until[left[some]]) & (rank <= b_until[right[some]])
                fits[some[joins]] = False
        return fits[back]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, one after the other, and how many each has."""
        if not len(words):
            return np.empty(0, np.int32), np.empty(0, np.int64)
        names = words.to_pylist()
        sizes = np.asarray(pc.binary_length(words), np.int64) + 1
        stops = np.cumsum(sizes)
        marked = _GAP.join([*names, ""]).encode().decode("latin-1").replace(_GAP, _END)
        found = np.fromiter(chain.from_iterable(self.longest.iter_long(marked)), np.int64).reshape(-1, 2)
        ends, ids = found[:, 0] + 1, found[:, 1]
        owner = np.searchsorted(stops, ends)
        wrong = np.bincount(owner, self.lengths[ids], len(words)) != sizes
        wrong[owner[ends - self.lengths[ids] < (stops - sizes)[owner]]] = True
        near = np.flatnonzero((owner[1:] == owner[:-1]) & ~wrong[owner[1:]])
        wrong[owner[near[~self._fit(ids[near], ids[near + 1])]]] = True
        failed = [names[w] for w in np.flatnonzero(wrong).tolist()]
        shown = _GAP.join(failed).encode().decode("latin-1").translate(self.shown).split(self.shown[0]) if failed else []
        merged = [[t.id for t in self.model.tokenize(word)] for word in shown]
        kept = ~wrong[owner]
        counts = np.bincount(owner[kept], minlength=len(words))
        counts[wrong] = [len(x) for x in merged]
        first = np.cumsum(counts) - counts
        out = np.empty(int(counts.sum()), np.int32)
        out[ragged(first[~wrong], counts[~wrong])] = ids[kept]
        out[ragged(first[wrong], counts[wrong])] = np.fromiter(chain.from_iterable(merged), np.int32)
        return out, counts

    def _normal(self, chunks: list[str]) -> str:
        """The chunks in the file's normal form, joined by ``_GAP``."""
        joined = _GAP.join(chunks)
        try:
            joined.encode("latin-1")  # here the normal form is lower case
            return joined.lower()
        except UnicodeEncodeError:
            return self.normalizer.normalize_str(joined)

    def _learn(self, chunks: list[str]) -> None:
        """Encode new white-space-free chunks of text and remember them."""
        joined = "".join(chunks)
        odd = []
        if _GAP in joined or self.special_parts.search(joined):
            odd = [c for c in chunks if _GAP in c or self.special_parts.search(c)]
            chunks = list(dict.fromkeys(chunks).keys() - set(odd))
        parts = []
        for i in range(0, len(chunks), 1000):  # one chunk of another script doesn't slow down all others
            parts += [*self.parts.findall(self._normal(chunks[i:i + 1000])), _GAP]
        coded = pa.array(parts, pa.large_string()).dictionary_encode()
        gap = coded.dictionary.index(_GAP).as_py() if parts else -1
        codes = np.asarray(coded.indices)
        owner, word = (np.cumsum(codes == gap) - (codes == gap))[codes != gap], codes[codes != gap]
        ids, counts = self.encode_words(coded.dictionary.filter(pc.not_equal(coded.dictionary, _GAP)))
        word = word - (word > gap)
        first = np.cumsum(counts) - counts
        special = [self._odd(c) for c in odd]
        new_ids = np.concatenate([ids[ragged(first[word], counts[word])], *(np.array(p, np.int32) for p in special)])
        new_counts = np.concatenate([np.bincount(owner, counts[word], len(chunks)), [len(p) for p in special]]).astype(np.int64)
        base = len(self.counts)
        self.known.update(zip([*chunks, *odd], range(base, base + len(new_counts))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(new_counts) - new_counts])
        self.counts = np.concatenate([self.counts, new_counts])
        self.uses = np.concatenate([self.uses, np.zeros_like(new_counts)])
        self.ids = np.concatenate([self.ids, new_ids.astype(np.int32)])

    def _odd(self, chunk: str) -> list[int]:
        """Ids of a chunk that holds a special token's text or the separator used above."""
        out: list[int] = []
        at = 0
        for m in [*self.special_parts.finditer(chunk), None]:
            text = self.normalizer.normalize_str(chunk[at:m.start() if m else None])
            for word in self.words.findall(text):
                out += self.merge(word.encode().decode("latin-1"))
            if m:
                out.append(self.special[m[0]])
                at = m.end()
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the offsets at which each text's ids begin.

        Neither merging nor the vocabulary's word pattern reaches across
        white space, so each distinct chunk between blanks is encoded once.
        """
        chunks = pc.ascii_split_whitespace(texts)
        coded = chunks.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > self.remembered:
            self._forget()
        new = [c for c in distinct if c not in self.known]
        for i in range(0, len(new), _LEARNED_AT_ONCE):
            self._learn(new[i:i + _LEARNED_AT_ONCE])
        slots = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        self.uses[slots] += 1
        order = slots[np.asarray(coded.indices)] if len(distinct) else np.empty(0, np.int64)
        counts = self.counts[order]
        ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        offsets = np.asarray(chunks.offsets, np.int64)
        return self.ids[ragged(self.starts[order], counts)], ends[offsets - offsets[0]]

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids as the file defines it: the vocabulary's own spellings, joined by spaces."""
        return b" ".join(map(self.written.__getitem__, ids.tolist())).decode()


@lru_cache(maxsize=1)
def shared_encoder(vocabulary: str) -> WordBpe:
    """The encoder of a tokenizer file's content, built once for all tasks of a worker process."""
    return WordBpe(vocabulary)


def encoded_batches(batches: Iterator[pa.RecordBatch], bpe: WordBpe) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of record batches with a ``text`` column, each with its ids and their offsets by row."""
    for batch in batches:
        texts = as_text(batch.column("text"))
        for a, b in slices(texts, 2_000_000):
            yield batch.slice(a, b - a), *bpe.encode(texts.slice(a, b - a))


def encode_documents(docs: DataFrame, vocabulary: str, keep_ids: bool = True) -> DataFrame:
    """Encode and decode every whole text with the tokenizer file's content ``vocabulary``.

    Takes columns ``doc_id`` and ``text`` (others are left out; a null text is
    empty) and returns per row: doc_id, n_tokens, ids_sha256 (of the ids as
    little-endian unsigned 32-bit integers), decoded_sha256 and, with
    ``keep_ids``, the ids and the decoded text themselves.
    """
    fields = [("doc_id", T.LongType()), ("n_tokens", T.LongType()), ("ids_sha256", T.StringType()),
              ("decoded_sha256", T.StringType())]
    if keep_ids:
        fields += [("ids", T.ArrayType(T.IntegerType())), ("decoded", T.StringType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_encoder(vocabulary)
        for part, ids, offsets in encoded_batches(batches, bpe):
            little = ids.astype("<u4")
            rows = [little[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
            decoded = [bpe.decode(x) for x in rows]
            out = [part.column("doc_id").cast(pa.int64()), pa.array(np.diff(offsets)),
                   pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in rows]),
                   pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded])]
            if keep_ids:
                out += [pa.array([x.astype(np.int32) for x in rows], pa.list_(pa.int32())), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(out, names=[n for n, _ in fields])

    return docs.select("doc_id", "text").mapInArrow(run, T.StructType([T.StructField(n, t) for n, t in fields]))
