"""The corpus pipeline over a small landed corpus with nulls and repeated rows."""

import os

import pytest

import corpus_pipeline


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    one, two, three, four = (" ".join(f"{name}{k}" for k in range(40)) for name in ("stone", "river", "house", "cloud"))
    rows = [(None, one), (None, two), (None, two), (7, three), (7, three), (7, four), (3, four), (None, four)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, one), (None, two), (7, three), (3, four)], key=str)


def test_pipeline_keeps_clean_documents_once(spark, data_root):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    folder = os.path.join(data_root, "odd")
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    kept = corpus_pipeline.run(spark, folder)
    assert kept.columns == [*spark.read.parquet(f"{folder}/documents.parquet").columns, "ids"]
    rows = kept.collect()
    assert len({r.doc_id for r in rows}) == len(rows) > len(docs) / 2
    long = [r.text for r in rows if len(r.text or "") > 200]
    assert len(set(long)) == len(long)
    assert all(r.n_chars == len(r.text) and len(r.text) <= len(docs[r.doc_id].text) for r in rows if r.text)


def test_columns_of_any_name_survive(spark, data_root):
    folder = os.path.join(data_root, "odd")
    text = " ".join(f"wörd{i}" for i in range(30))
    rows = [(1, text, 1, "a", 2.5, True), (2, "prefix " + text + " Ende", 2, None, None, None), (3, None, None, "b", 0.5, False), (4, "", 0, "", 0.0, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint, cut string, hits double, Ids boolean")
    cut = corpus_pipeline.cut_repeats(spark, docs, folder)
    assert cut.schema == docs.schema
    got = {r.doc_id: r for r in cut.collect()}
    assert got[1] == (1, text, len(text), "a", 2.5, True) and got[2].text == "prefix  Ende" and got[3].text is None and got[3].cut == "b"
    assert sorted(corpus_pipeline.drop_contaminated(spark, docs, folder).collect()) == sorted(docs.collect())
    if os.environ.get("TOKENIZER_DIR"):
        ids = corpus_pipeline.add_piece_ids(spark, docs, folder)
        assert ids.columns == [*docs.columns, "ids_"] and [r.Ids for r in ids.orderBy("doc_id").collect()] == [True, None, False, None]
