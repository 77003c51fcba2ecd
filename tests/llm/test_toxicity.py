"""The toxicity grammar: clauses, learned insults, held-out accuracy."""

import os

from pyspark.sql import functions as F

from entityflow.llm import jobs, toxicity

GRAMMAR = toxicity.Grammar({"idiot": 1.0, "imbécil": 0.8})


def test_clauses_weigh_what_surrounds_an_insult():
    weight = GRAMMAR.clause_weight
    assert weight("what an idiot") == 1.0
    assert weight("you are an idiot") == 1.5
    assert weight("you are not an idiot") == 1.5 * 0.25
    assert weight("he said you are an idiot") == 1.5 * 0.5
    assert weight("not that it matters at all but idiot") == 1.0
    assert weight("dos imbéciles") == 0.8
    assert weight("i will kill you") == 1.0 and weight("you kill time") == 0.0
    assert weight("antidiotic") == weight("") == 0.0


def test_clauses_are_weighed_one_by_one():
    alone = GRAMMAR.features("Idiot!")
    assert GRAMMAR.features("He is not. IDIOT!") [0] == alone[0]
    assert GRAMMAR.features("Nothing to see.") == (0.0, 0.0)
    short, long = GRAMMAR.score(["you idiot", "you idiot" + " fine" * 5000])
    assert short > 0.5 > long


def test_insults_are_learned_from_toxic_texts():
    texts = [f"text{i} zorgling{i % 3} common words" for i in range(30)] + [f"text{i} common words of others" for i in range(300)]
    assert list(toxicity.learn_insults(texts, [True] * 30 + [False] * 300)) == ["zorgling"]


def test_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    scored = jobs.score_toxicity(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    counts = {(r.toxic, r.predicted): r["count"] for r in scored.where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    caught, missed, wrong = counts[1, 1], counts.get((1, 0), 0), counts.get((0, 1), 0)
    assert caught / (caught + missed) > 0.9 and caught / (caught + wrong) > 0.95


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None, 0.1), (1, "", 0.1), (None, "you idiot", None), (4, "a " * 100_000, 0.3)], "doc_id bigint, text string, score double")
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    grammar = toxicity.train_grammar(docs, none)
    got = docs.select("doc_id", toxicity.toxicity_score(F.col("text"), grammar).alias("s")).collect()
    assert len(got) == 4 and all(0 <= r.s < 0.5 for r in got)
    assert docs.limit(0).select(toxicity.toxicity_score(F.col("text"), grammar)).isEmpty()
