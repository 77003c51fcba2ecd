"""Operators over documents, against brute-force readings of small made-up tables."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from entityflow.llm import byte_model, decontamination, jobs, pieces, quality, repeats, simhash, spot_signatures

DOCS = "doc_id bigint, text string, hits string, found string, row string, anchors string"
WORDS = "the of and stone river blue a mountain house is green old".split()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, copies, near copies, nulls, blanks, one very long."""
    draw = random.Random(5)
    made = [" ".join(draw.choice(WORDS) + str(draw.randrange(30)) for _ in range(draw.randrange(5, 90))) for _ in range(60)]
    made += made[:8] + [t + " tail" for t in made[:12]] + [made[3][40:] + made[4], "é" * 70, "ab" * 400]
    return [*made, None, "", "  \n", "x", " ".join(made) * 8]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "h", "f", "r", "a") for i, t in enumerate(texts)], DOCS)


def test_hits_equal_a_window_by_window_search(spark, docs, texts):
    items = [(1, texts[0]), (2, texts[1][:30]), (3, None), (4, ""), (2, texts[1][:30]), (None, texts[2])]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = {r.doc_id: r.h for r in docs.select("doc_id", decontamination.benchmark_hits(F.col("text"), benchmark).alias("h")).collect()}
    for doc_id, text in enumerate(texts):
        words, hit, found = decontamination.words((text or "").encode()), set(), set()
        for item_id, item in items:
            for run in decontamination.item_windows((item or "").encode(), 13):
                for at in range(len(words) - len(run) + 1):
                    if tuple(words[at : at + len(run)]) == run:
                        hit.update(range(at, at + len(run)))
                        found.add("" if item_id is None else str(item_id))
        h = got[doc_id]
        assert (h.n_words, h.n_hit, h.items) == (len(words), len(hit), sorted(found))
        assert sum(len(decontamination.words(text[s.start : s.end].encode())) for s in h.spans) == len(hit)


def test_hits_without_items_or_documents(spark, docs):
    none = spark.createDataFrame([], "item_id int, text string")
    column = decontamination.benchmark_hits(F.col("text"), none).alias("h")
    assert docs.select(column).where("h.n_hit > 0").isEmpty()
    assert docs.limit(0).select(column).isEmpty()


def components(prints, max_bits):
    root = list(range(len(prints)))

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return [top(k) for k in range(len(prints))]


def test_near_duplicates_equal_all_pairs(docs, texts):
    prints = [simhash.fingerprint(t, 3) for t in texts]
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert [got[i].component_id for i in range(len(texts))] == components(prints, 3)
    assert simhash.near_duplicates(docs.limit(0)).isEmpty()


def test_links_of_busy_keys_are_found_in_blocks(spark):
    draw = random.Random(2)
    prints = sorted({sum(1 << b for b in draw.sample(range(12), 3)) for _ in range(150)} | {draw.getrandbits(63) for _ in range(50)})
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    links = simhash.near_links(frame, 3, block=10).collect()
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    root = {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert [prints.index(root[p]) for p in prints] == components(prints, 3)


@pytest.mark.parametrize("size", [10**3, 10**7, 10**10])
def test_keys_meet_for_all_close_fingerprints(size):
    both = np.full((64, 64), size / 4) + np.eye(64) * size / 4
    masks, draw = simhash.plan_keys(size, both, 3), random.Random(size)
    for _ in range(300):
        apart = sum(1 << b for b in draw.sample(range(64), 3))
        assert any(apart & mask == 0 for mask in masks)


def test_repeats_equal_a_search_of_every_string(docs, texts):
    first = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        for p in range(len(data) - 49):
            first.setdefault(data[p : p + 50], i)
    cut = repeats.without_repeats(docs, "found2")
    assert cut.columns == [*docs.columns, "found2"]
    for row in cut.collect():
        data = (texts[row.doc_id] or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if first[data[p : p + 50]] < row.doc_id:
                gone[p : p + 50] = b"\1" * 50
        assert bytes(row.found2.kept) == bytes(b for b, g in zip(data, gone, strict=True) if not g)
    assert repeats.without_repeats(docs.limit(0)).isEmpty()


def test_repeats_keep_rows_without_id(spark):
    rows = spark.createDataFrame([(None, "x" * 80), (1, "x" * 80), (2, "x" * 80)], "doc_id bigint, text string")
    assert {(r.doc_id, len(r.cut.kept)) for r in repeats.without_repeats(rows).collect()} == {(None, 80), (1, 80), (2, 0)}


def test_copies_settled_early_leave_the_marks_as_they_are(monkeypatch):
    draw = random.Random(8)
    passage = " ".join(draw.choice(WORDS) + str(draw.randrange(99)) for _ in range(40))
    # Made up: one passage in all documents, in falling and rising order of ids, with ends of their own.
    held = [(i * 37 % 101, f"{draw.randrange(4)} {passage} {draw.choice(WORDS)}{draw.randrange(3)} {passage[: draw.randrange(200)]}") for i in range(101)]
    packed = []
    for start in range(0, len(held), 7):
        ids, texts = zip(*held[start : start + 7], strict=True)
        keys = repeats.anchors([t.encode() for t in texts], 3)[0].view("int64").tolist()
        batch = pa.record_batch([pa.array(ids), pa.array(texts), pa.array([keys] * len(ids))], ["doc_id", "text", "anchors"])
        packed += [row for found in repeats._surroundings(3)(iter([batch])) for row in found.to_pylist()]
    rows = pa.RecordBatch.from_pylist(sorted(packed, key=lambda row: row["bucket"]))

    def marks():
        return sorted(tuple(row.values()) for found in repeats._marks(iter([rows])) for row in found.to_pylist())

    whole = marks()
    monkeypatch.setattr(repeats, "HELD", 50)
    assert marks() == whole and len(whole) > 1000


@pytest.fixture(scope="module")
def model_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, jobs.PIECE_MODEL)


def test_pieces_equal_the_library(docs, texts, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = docs.select("doc_id", pieces.encode_pieces(F.col("text"), model_path).alias("ids"))
    for row in ids.select("*", pieces.decode_pieces(F.col("ids"), model_path).alias("back")).collect():
        if len(texts[row.doc_id] or "") < 5000:
            assert row.ids == library.encode(texts[row.doc_id] or "", add_eos=True)
        assert row.back == (texts[row.doc_id] or "")


def test_pieces_of_odd_strings(model_path):
    with open(model_path, "rb") as file:
        table = pieces.PieceTable(file.read())
    draw = random.Random(1)
    odd = ["".join(draw.choice(" ▁\n\rab{);é<0x>😀\x00") for _ in range(draw.randrange(40))) for _ in range(3000)]
    assert table.encode(odd) == table.library.encode(odd, add_eos=True)


def test_quality_on_texts_that_were_held_out(spark):
    draw = random.Random(3)

    def made(good):  # made-up prose, and the same in capitals with signs
        text = " ".join(draw.choice(WORDS) for _ in range(draw.randrange(20, 200)))
        return text if good else text.upper().replace(" ", "!! ")

    rows = [(i, made(i % 4 > 0), int(i % 4 > 0)) for i in range(500)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, good int")
    network = quality.train_network(frame.drop("good"), frame.where("doc_id < 400").drop("text"))
    tried = frame.union(spark.createDataFrame([(900, None, None), (901, "", None)], frame.schema))
    scores = {r.doc_id: r.s for r in tried.select("doc_id", quality.quality_score(F.col("text"), network).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == bool(good) for i, _, good in rows[400:])
    assert scores[900] == scores[901] and 0 <= scores[900] <= 1


def test_quality_without_labels(spark, docs):
    labels = spark.createDataFrame([], "doc_id int, good int")
    assert isinstance(quality.train_network(docs, labels), quality.Network)


def test_language_scores(spark, docs, texts):
    got = {r.doc_id: r for r in byte_model.score(docs, byte_model.train(docs.where("doc_id % 3 > 0"))).collect()}
    tokens = [[w.decode() for w in (t or "").encode().lower().split()] + ["end of text"] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 3 for w in t)
    size = sum(counts.values()) + len(counts) + 1
    for i, text in enumerate(tokens):
        assert (got[i].n_tokens, got[i].n_known) == (len(text), sum(w in counts for w in text))
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / size) for w in text))
        assert got[i].score < 0


def test_bytes_after_any_context_add_up_to_one():
    numbers, times = np.unique(byte_model.codes([b"abracadabra\n", b"abrasive\n"]), return_counts=True)
    counts = []
    for k in range(byte_model.ORDER + 1):
        low, place = np.unique(byte_model.lowest(numbers, k + 1), return_inverse=True)
        counts.append((low, np.bincount(place, times)))
    model = byte_model.ByteModel(counts)
    for context in (b"\n\nabr", b"zzzzz", b"zzzza"):
        after = (np.uint64(int.from_bytes(context, "big")) << np.uint64(8)) | np.arange(256, dtype=np.uint64)
        assert (10 ** model._by_escapes(after)).sum() == pytest.approx(1)


@pytest.mark.parametrize("support", [1, 300, 1 << 23])
def test_language_scores_use_rare_contexts(docs, texts, monkeypatch, support):
    monkeypatch.setattr(byte_model, "SUPPORT", support)
    read = [byte_model.normalised(t) for t in texts]
    numbers, times = np.unique(byte_model.codes([t for i, t in enumerate(read) if i % 3]), return_counts=True)
    counts = []
    for k in range(byte_model.ORDER + 1):
        low, place = np.unique(byte_model.lowest(numbers, k + 1), return_inverse=True)
        counts.append((low, np.bincount(place, times)))
    model = byte_model.ByteModel(counts)
    for row in byte_model.score(docs, byte_model.train(docs.where("doc_id % 3 > 0"))).collect():
        assert row.score == pytest.approx(model._by_escapes(byte_model.codes([read[row.doc_id]])).sum())


def test_language_scores_without_training_texts(docs):
    scored = byte_model.score(docs.limit(5), byte_model.train(docs.limit(0))).collect()
    assert len(scored) == 5 and all(r.n_known == 0 and r.train_tokens == 0 for r in scored)


def test_fingerprints_compare_texts(spark, docs, texts):
    found = docs.select("doc_id", spot_signatures.spots(F.col("text")).alias("s"))
    sets = {r.doc_id: set(r.s) for r in found.collect()}
    assert sets[0] == sets[60] and not sets[texts.index(None)]
    near = {(r.query_id, r.doc_id) for r in spot_signatures.matches(docs.where("doc_id % 5 = 0"), docs).collect()}
    alike = {(i, j) for i in sets for j in sets if i % 5 == 0 and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    assert near == alike


def test_copies_with_a_word_less_stay_alike_at_any_length(spark):
    rows = []
    for anchored in range(9, 16):
        words = [w for k in range(30) for w in (["the"] if k < anchored else []) + [f"stone{k}"]]
        rows += [(anchored, " ".join(words), " ".join(words[1:])), (anchored, " ".join(words), " ".join(words[:-1]))]
    frame = spark.createDataFrame(rows, "anchored int, text string, edited string")
    alike = spot_signatures.likeness(spot_signatures.spots(F.col("text")), spot_signatures.spots(F.col("edited")))
    found = [r.alike for r in frame.select(alike.alias("alike")).collect()]
    assert min(found) >= spot_signatures.SIMILAR, found


def test_fingerprint_of_a_long_run_of_anchors(spark):
    rows = spark.createDataFrame([("the " * 100_000 + "end",)], "text string")
    assert len(rows.select(spot_signatures.spots(F.col("text")).alias("s")).first().s) > 0


def test_jobs_run_over_odd_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in jobs.remove_repeats(spark, folder).collect():
        assert row.n_bytes == len(texts[row.doc_id])
        if not row.n_removed:
            assert row.kept_sha256 == hashlib.sha256(texts[row.doc_id]).hexdigest()


def test_benchmark_in_parts_finds_the_same(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.01"
    whole = jobs.find_benchmark_passages(spark, folder).collect()
    monkeypatch.setattr(decontamination, "PART_CHARS", 2000)
    assert sorted(map(str, jobs.find_benchmark_passages(spark, folder).collect())) == sorted(map(str, whole))
    assert any(r.contaminated for r in whole)
