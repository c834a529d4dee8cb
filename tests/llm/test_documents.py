"""Document jobs on small tables made here, against plain rebuilds of what they compute."""

import hashlib
import os
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from basketry.llm.bpe import WordBpe, encode_documents
from basketry.llm.components import components
from basketry.llm.exact_dedup import directory, exact_duplicates
from basketry.llm.language_id import fit_language_model, predict_language
from basketry.llm.language_model import Tokens, _blocks, score_documents
from basketry.llm.near_dedup import near_duplicates, shingle_sets
from basketry.llm.neighbours import Cells, nearest_neighbours
from basketry.llm.packing import hilbert_key, pack
from basketry.llm.queries import vocabulary
from basketry.llm.staging import new_folder, staged
from basketry.llm.token_counts import count_tokens, cut
from basketry.llm.toxicity import ToxicityModel, fit_toxicity_model, fold, score_toxicity
from basketry.llm.warc import audit, merkle_tree, write_warc

# Odd texts invented for these tests: nothing, blanks, special tokens, other scripts, marks, a control character.
ODD = [None, "", "  \t\n", "one", "one  two\n", "one two", "ONE two three four five six seven", "<|endoftext|>a <|startoftext|>",
       "it's 12 ΑΣ İstanbul é́ 漢字 🙂🙂", "a\x00b\x00\x00 </w>", "word " * 3000, "x" * 5000]
SCHEMA = "doc_id long, text string, score string, kept string"


@pytest.fixture(scope="module")
def odd(spark):
    """The odd texts, a null id, a repeated row, and columns whose names results use too."""
    rows = [(i, t, "mine", None) for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[6], (None, "one two", None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_encoding_equals_the_library(odd, library):
    rows = encode_documents(odd, vocabulary()).collect()
    assert len(rows) == len(ODD) + 2
    for r in rows:
        if r.doc_id is not None:
            ids = library.encode(ODD[r.doc_id] or "", add_special_tokens=False).ids
            assert r.ids == ids and r.n_tokens == len(ids)
            assert r.decoded == library.decode(ids, skip_special_tokens=False)
            assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_encoder_keeps_common_words_when_it_makes_room(library):
    bpe, learnt = WordBpe(vocabulary(), remembered=40), []
    learn = bpe._learn
    bpe._learn = lambda chunks: (learnt.extend(chunks), learn(chunks))
    for i in range(30):  # invented words, new in each call, beside two common ones
        text = " ".join(["common", *(f"rare{i}x{j}" for j in range(9)), "words"])
        assert bpe.encode(pa.array([text], pa.large_string()))[0].tolist() == library.encode(text, add_special_tokens=False).ids
    assert learnt.count("common") == learnt.count("words") == 1
    assert len(bpe.known) <= 60


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_equal_the_library(odd, name):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    for r in count_tokens(odd, vocabulary(name).encode(), limit=10).where("doc_id is not null").collect():
        text = ODD[r.doc_id] or ""
        n = len(whole.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 10)


def test_long_texts_are_cut_between_letters():
    parts = cut("ab  cd ef " * 50, 40)
    assert len(parts) > 5 and "".join(parts) == "ab  cd ef " * 50
    assert all(re.match(" [a-z]", p) for p in parts[1:])


@pytest.mark.parametrize("key_bits", [64, 2])
def test_exact_copies(odd, key_bits):
    rows = exact_duplicates(odd, bucket_bytes=1000, key_bits=key_bits).collect()
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in enumerate(ODD)} | {None: "one two"}
    assert sum(r.kept for r in rows) == len(set(normal.values()))
    for r in rows:
        same = [i for i, t in normal.items() if t == normal[r.doc_id]]
        assert r.keep_id == min(i for i in same if i is not None)
        assert r.group_size == len(same) + (6 in same)
        assert r.text_sha256 == hashlib.sha256(normal[r.doc_id].encode()).hexdigest()


def test_directory_splits_only_full_buckets():
    assert directory(np.array([9, 9, 1, 1, 1, 1, 1, 1]), 10).tolist() == [0, 1, 2, 4]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def _linked_groups(texts, n, percent):
    """Smallest id reachable over links, by comparing every pair."""
    sets = {i: {tuple(t.split()[j:j + n]) for j in range(len(t.split()) - n + 1)} for i, t in texts.items()}
    label = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return sets, label


def test_near_copies_that_differ_alike_from_a_common_original(spark):
    rng = np.random.default_rng(8)
    base = [f"w{x}" for x in range(60)]
    texts = {0: " ".join(base)}
    for i in range(1, 220):  # up to three changes, of which some are shared, and some words more or less at the end
        words = list(base)
        for at in rng.integers(0, 60, rng.integers(1, 4)):
            words[at] = f"n{at}-{rng.integers(0, 3)}"
        texts[i] = " ".join(words[:60 - rng.integers(0, 3)] + ["more"] * rng.integers(0, 2))
    _, label = _linked_groups(texts, 3, 85)
    rows = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 3, 85).collect()
    assert len(set(label.values())) > 5
    assert {r.doc_id: r.component_id for r in rows} == label


def test_near_copies_equal_brute_force(spark, odd):
    rng = np.random.default_rng(3)
    base = [[f"w{x}" for x in rng.integers(0, 500, 120)] for _ in range(6)]
    texts = {}
    for i in range(90):  # copies with up to nine changed words, so that some pairs stand on either side of the threshold
        words = list(base[i % 6])
        for at in rng.integers(0, 120, rng.integers(0, 10)):
            words[at] = f"n{rng.integers(0, 10**6)}"
        texts[i] = " ".join(words)
    rows = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    sets, label = _linked_groups(texts, 5, 80)
    assert {i: r.component_id for i, r in rows.items()} == label
    assert all(r.n_shingles == len(sets[i]) and r.kept == (label[i] == i) for i, r in rows.items())
    few = {r.doc_id: r for r in near_duplicates(odd).where("doc_id is not null").collect()}
    assert [few[i].n_shingles for i in range(7)] == [0, 0, 0, 1, 1, 1, 3]
    assert few[5].component_id == 4 and few[1].component_id == 1


def test_shingles_of_many_texts_take_little_memory():
    texts = pa.array([" ".join(f"w{i}-{j}" for j in range(400)) for i in range(1500)], pa.large_string())
    tracemalloc.start()
    shingles, offsets = shingle_sets(texts, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * texts.nbytes
    apart = [shingle_sets(texts.slice(i, 1), 5)[0] for i in range(0, 1500, 100)]
    assert all((shingles[offsets[i * 100]:offsets[i * 100 + 1]] == x).all() and len(x) == 396 for i, x in enumerate(apart))


def test_near_copies_reach_python_in_small_batches(spark, monkeypatch):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before, seen = spark.conf.get(setting), {}

    def noted(df, name, *args, **kwargs):
        seen[name] = kwargs.get("batch_bytes")
        return staged(df, name, *args, **kwargs)

    monkeypatch.setattr("basketry.llm.near_dedup.staged", noted)
    near_duplicates(spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e g")], "doc_id long, text string")).count()
    assert all(seen[name] <= 4_000_000 for name in ("sketches", "links", "differences"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["n", "bytes"])

    texts = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("x"), 1000).alias("text"))
    found = staged(texts.mapInArrow(sizes, "n long, bytes long"), "sizes", batch_bytes=500_000).collect()
    assert sum(r.n for r in found) == 2000 and max(r.bytes for r in found) <= 500_000
    assert spark.conf.get(setting) == before


def test_packing_keeps_every_token(odd, library):
    rows = pack(odd.where("doc_id is not null"), vocabulary(), length=64).orderBy("sequence_id", "offset").collect()
    ends = {}
    for r in rows:
        assert r.offset == ends.get(r.sequence_id, 0) and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        ends[r.sequence_id] = r.offset + r.length
    assert set(list(ends.values())[:-1]) == {64}
    for i, text in enumerate(ODD):
        pieces = sorted({(r.start, tuple(r.ids)) for r in rows if r.doc_id == i})
        if i != 6:  # that row comes twice
            assert [x for _, p in pieces for x in p] == library.encode(text or "", add_special_tokens=False).ids + [2]


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_key(cells, bits=3)
    assert sorted(keys) == list(range(512))
    assert (abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def _invented(words, n, seed):
    rng = np.random.default_rng(seed)
    return [" ".join(rng.choice(words, 30)) for _ in range(n)]


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts in two invented languages; every fourth has an invented insult."""
    rows = []
    for lang, words in (("aa", ["toka", "mika", "kato", "takimo"]), ("bb", ["schren", "lurch", "brunz", "flesch"])):
        for i, t in enumerate(_invented(words, 60, 1)):
            rows.append((len(rows), t + (" Blorkhead blorking" if i % 4 == 0 else ""), lang, int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")


def test_language_of_held_out_texts(labelled, odd, empty):
    model = fit_language_model(labelled, F.col("doc_id") % 5 != 0)
    found = predict_language(labelled.where("doc_id % 5 = 0"), model).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found)
    few = {r.doc_id: r for r in predict_language(odd, model).collect()}
    assert few[0].lang_pred == few[2].lang_pred == "und" and few[3].lang_pred in ("aa", "bb")
    nothing = fit_language_model(empty.withColumn("lang", F.lit("aa")), F.lit(True))
    assert {r.lang_pred for r in predict_language(odd, nothing).collect()} == {"und"}


def test_toxicity_of_held_out_texts(labelled, odd):
    model = fit_toxicity_model(labelled, labelled.select("doc_id", "toxic"), F.col("doc_id") % 5 != 0)
    found = score_toxicity(labelled.where("doc_id % 5 = 0"), model).collect()
    assert all(r.predicted == r.toxic for r in found)
    assert all(r.predicted == 0 and r.score < 0.5 for r in score_toxicity(odd, model).collect())


def test_toxicity_sample_keeps_the_share_of_toxic_texts(spark):
    # Made-up texts: a tenth is toxic, and an invented insult stands in most of those and in a few clean ones.
    rng = np.random.default_rng(2)
    rows = [(i, t + (" blorkhead" if rng.random() < (0.7 if i % 10 == 0 else 0.05) else ""), int(i % 10 == 0))
            for i, t in enumerate(_invented(["toka", "mika", "kato", "takimo"], 6000, 3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    whole, part = ({r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity_model(docs, docs.select("doc_id", "toxic"), F.lit(True), n)).collect()}
                   for n in (6000, 300))
    assert max(abs(whole[i] - part[i]) for i in whole) < 0.1


def test_stages_without_labels_ids_or_rows(spark, empty, tmp_path):
    """Made-up rows without languages or toxic labels, some without an id; then no rows at all."""
    folder, kinds = str(tmp_path), "doc_id long, text string, lang string"
    empty.select("doc_id", F.lit(None).cast("int").alias("toxic")).write.parquet(f"{folder}/labels.parquet")
    rows = [(1, "one two", None), (None, "one  two", None), (None, "three", None), (None, "three", None), (2, "four", None)]
    for docs, left in ((spark.createDataFrame(rows, kinds), [(1, "one two"), (2, "four"), (None, "three")]),
                       (spark.createDataFrame([], kinds), [])):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, folder)
            if name in ("language ID", "toxicity"):
                assert docs.count() == (len(rows) if left else 0), name
        assert sorted((tuple(r)[:2] for r in docs.collect()), key=str) == sorted(left, key=str)


def test_folding_and_exception_phrases(spark):
    assert fold("Bl0rk! ВLORK blörk") == " blork blork blork "
    docs = spark.createDataFrame([(0, "you bl0rk"), (1, "a blork valve is fine")], "doc_id long, text string")
    model = ToxicityModel({" blork ": 5.0}, frozenset(["blork valve"]), np.array([-3.0, 4.0, 0.0]))
    assert [r.predicted for r in score_toxicity(docs, model).orderBy("doc_id").collect()] == [1, 0]


def test_likelihood_beats_word_counts_on_held_out_texts(labelled, odd, empty):
    rows = score_documents(labelled.withColumn("held_out", F.col("doc_id") % 5 == 0)).collect()
    assert len(rows) == 120 and {r.train_tokens for r in rows} == {sum(r.n_tokens for r in rows if not r.held_out)}
    assert sum(r.score - r.base_score for r in rows if r.held_out) > 0
    few = {r.doc_id: r for r in score_documents(odd.withColumn("held_out", F.lit(False))).collect()}
    assert few[0].n_tokens == 1 and few[10].n_tokens == 3001 and all(r.score < 0 for r in few.values())
    assert score_documents(empty.withColumn("held_out", F.lit(False))).count() == 0


def test_blocks_hold_few_texts_as_tokens_at_once(monkeypatch):
    texts = [f"Some words of text {i} " * 5000 for i in range(60)]  # 6 MB made up for this test
    sizes, cut = [], Tokens._cut
    monkeypatch.setattr(Tokens, "of", lambda t: (sizes.append(t.nbytes), cut(t))[1])
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(60)), "text": texts, "held_out": [i % 10 == 0 for i in range(60)]})
    (block,) = (row for part in _blocks(iter([batch])) for row in part.to_pylist())
    assert max(sizes) < 600_000
    spelled, counts = block["spelled"].decode().split(), np.frombuffer(block["counts"], "<i4")[1:]  # the first is the end
    found = dict(zip(spelled, counts.tolist(), strict=True))
    assert found["words"] == 54 * 5000 and found["7"] == 5000 and found["10"] == 0 and len(found) == 64


def test_network_learns_from_texts_after_long_ones(spark):
    # Made-up texts: two million words of one kind come first, then short texts in which two others alternate.
    docs = spark.range(0, 242, 1, 1).select(F.col("id").alias("doc_id"), F.lit(False).alias("held_out"), F.when(
        F.col("id") < 42, F.repeat(F.lit("toka "), F.lit(50_000))).otherwise(F.repeat(F.lit("lurch schren "), F.lit(150))).alias("text"))
    late = score_documents(docs).where("doc_id >= 42").agg(F.sum("score") / F.sum("n_tokens")).first()[0]
    assert late > -0.3  # better than two words with even chances


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 16)).round(3)
    vectors[7] = vectors[3]
    bad = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + bad, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=5, block=150).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 400, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len({i for i, _ in found[q]} & set(np.argsort(-scores)[:5]))
        assert all(abs(s - scores[i]) < 1e-9 for i, s in found[q]) and len(found[q]) == 5
    assert hits >= 0.9 * 100


def test_neighbours_of_unequal_lengths_and_in_small_tables(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(600, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[::2] *= 3
    vectors[5] *= 1000
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q in range(0, 600, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(found[q] & set(np.argsort(-scores)[:10]))
    assert len(found) == 30 and all(len(f) == 10 for f in found.values()) and hits >= 0.9 * 300
    few = table.where("vec_id < 15")
    assert nearest_neighbours(few, few).count() == 15 * 14


def test_neighbours_multiply_only_what_shares_near_cells():
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(40, 32))
    vectors = centres[np.arange(8000) % 40] + rng.normal(size=(8000, 32)) * 0.05
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    queries = vectors[:80]
    cells = Cells(vectors)
    met = cells.scores(queries, 20)[:, :8000] > -np.inf
    assert met.mean() < 0.2 and met.sum(axis=1).min() >= 20
    best = np.argsort(-(queries @ vectors[cells.order].T), axis=1)[:, :20]
    assert np.take_along_axis(met, best, axis=1).mean() >= 0.9


def test_audit_finds_damaged_records_only(spark):
    quoted = "a page about archives\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n"  # made up
    rows = ([(i, f"http://example.org/{i}", f"<p>{i}</p>\r\n\r\n" * (i % 50)) for i in range(300)]
            + [(300, None, None), (301, "u", quoted), (302, "u", quoted), (303, "v", "twice"), (303, "v", "twice"), (None, "w", "x")])
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2, "page_id").persist()

    def replica(**changes):
        """The pages written again, with made-up damage: new text of some pages, None to lose one."""
        folder, changed = new_folder(spark, "test"), {int(k[1:]): v for k, v in changes.items()}
        html = F.when(F.lit(False), "")
        for page, text in changed.items():
            html = html.when(F.col("page_id") == page, text)
        lost = [page for page, text in changed.items() if text is None]
        write_warc(pages.withColumn("html", html.otherwise(F.col("html"))).where(~F.coalesce(F.col("page_id").isin(lost), F.lit(False))),
                   folder)
        return folder

    original = replica()
    tree = merkle_tree(spark, original, fanout=4).persist()
    records = tree.where("level = 0")
    assert sorted(map(str, (r.page_id for r in records.collect()))) == sorted(str(page) for page, *_ in rows)
    sizes = {r.file: r.size for r in records.groupBy("file").agg(F.sum("length").alias("size")).collect()}
    assert {r.file: r.length for r in tree.where("level = 4").collect()} == sizes and len(sizes) == 2
    starts, ends = ({(r.file, r.at) for r in records.select("file", at.alias("at")).collect()}
                    for at in (F.col("offset"), F.col("offset") + F.col("length")))
    assert starts - ends == {(file, 0) for file in sizes} and ends - starts == set(sizes.items())
    assert audit(spark, original, replica(), fanout=4).count() == 0
    found = audit(spark, original, replica(_30="longer" * 500, _77="", _302=quoted + "!", _120=None), fanout=4).collect()
    assert sorted(r.page_id for r in found) == [30, 77, 120, 302]
    assert [r.page_id for r in found if r.replica_sha256 is None] == [120]


def test_audit_follows_records_through_damaged_lengths(spark):
    record = "WARC/1.1\r\nWARC-Page-ID: {}\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    whole = [record.format(i, 5, f"text{i}") for i in range(9)]
    damaged = ["junk", *whole[:3], whole[3].replace("5", "900", 1), whole[4].replace("5", "x"), whole[5][:-6], *whole[6:8], whole[8][:-9]]
    folders = [new_folder(spark, "test") for _ in range(2)]
    for folder, parts in zip(folders, (whole, damaged)):
        spark.createDataFrame([("".join(parts),)], "value string").coalesce(1).write.option("lineSep", "\n").text(folder)
    found = audit(spark, *folders, fanout=2).collect()
    assert {r.page_id for r in found} == {None, 3, 4, 5, 8} and len(found) == 5


def test_empty_tables(empty):
    assert exact_duplicates(empty).count() == near_duplicates(empty).count() == pack(empty, vocabulary()).count() == 0


def test_stages_keep_columns_and_clean_texts(spark, labelled):
    folder = new_folder(spark, "tables")
    labelled.select("doc_id", "toxic").write.parquet(f"{folder}/labels.parquet")
    docs = labelled.select("doc_id", "text", "lang", F.lit("x").alias("score"))
    copies = docs.where("doc_id < 20").withColumn("doc_id", F.col("doc_id") + 1000)
    docs = docs.union(copies).union(spark.createDataFrame([(5000, None, "aa", "x")], docs.schema))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns, name
        docs = after
    assert {r.doc_id for r in docs.collect()} == {r.doc_id for r in labelled.where("toxic = 0").collect()}
