"""Jobs over the landed tables against plain readings, one document at a time."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pytest
import sentencepiece
import xxhash

from entityflow.llm import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def _sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", _lower(text))


def _remainder(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_pages_are_judged_by_the_longest_rule(spark, folder):
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    got = {r.page_id: r for r in jobs.judge_pages(spark, folder).collect()}
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()
    assert len(got) == len({p.page_id for p in pages})
    for page_id, url in pages:
        host, path = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url).groups() if url and "://" in url else ("", "")
        host = _lower(host)
        fits = [(len(h + p), h + p, verdict) for (h, p), verdict in rules.items() if f".{host}".endswith(f".{h}") and path.startswith(p)]
        rule, verdict = max(fits)[1:] if fits else (None, got[page_id].verdict)
        assert tuple(got[page_id])[1:5] == (host, path, rule, verdict)


def test_near_duplicates_equal_a_comparison_of_all_fingerprints(spark, folder, documents):
    prints = {}
    for doc_id, text in documents.items():
        words = _words(text)
        shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[doc_id] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    component = {doc_id: doc_id for doc_id in prints}
    changed = True
    while changed:
        changed = False
        for one, a in prints.items():
            least = min(component[other] for other, b in prints.items() if (a ^ b).bit_count() <= 3)
            changed |= least < component[one]
            component[one] = min(component[one], least)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.group_near_duplicates(spark, folder).collect()}
    assert got == {doc_id: (f"{prints[doc_id]:016x}", component[doc_id]) for doc_id in prints}


def test_pieces_are_the_librarys(spark, folder, documents):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL))
    rows = jobs.encode_documents(spark, folder).collect()
    assert len(rows) == len(documents)
    for row in rows:
        ids = library.encode(documents[row.doc_id], add_eos=True)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), _sha256(" ".join(map(str, ids))), _sha256(library.decode(ids)))


def test_word_scores_are_learned_from_training_documents(spark, folder, documents):
    end = object()
    counts = Counter(w for i, text in documents.items() if _remainder(i, 7) != 2 for w in [*_words(text), end])
    total, distinct = sum(counts.values()), len(counts)
    for row in jobs.score_language(spark, folder).collect():
        tokens = [*_words(documents[row.doc_id]), end]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (_remainder(row.doc_id, 7) == 2, len(tokens), total)
        assert row.n_known == sum(counts[w] > 0 for w in tokens)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0


def test_quality_is_told_on_held_out_documents(spark, folder, documents):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = jobs.score_quality(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(documents)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) and r.held_out == (_remainder(r.doc_id, 5) == 0) for r in rows)
    told = [(r.score, labels.get(r.doc_id)) for r in rows if r.held_out]
    good, poor = ([score for score, label in told if label == wanted] for wanted in (1, 0))
    assert sum(g > p for g in good for p in poor) >= 0.9 * len(good) * len(poor)


def test_page_texts_have_their_length(spark, folder):
    pages = {r.page_id: r for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    for row in jobs.extract_pages(spark, folder).collect():
        assert row.url == pages[row.page_id].url and row.n_chars == len(row.text)
        assert not re.search(r"[^\S\n ]|  |\n\n\n|^\s|\s$", row.text)
        assert bool(row.text) <= bool(pages[row.page_id].html)
