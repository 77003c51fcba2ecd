"""Last-wins reduction of keyed entry arrays, checked against a plain-Python reading."""

from pyspark.sql import functions as F

from entityflow.functions.values import keyed_map, last_wins, pairs_to_map


def python_last_wins(entries):
    if entries is None:
        return None
    kept = []
    for i, (k, v) in enumerate(entries):
        if k is not None and all(later[0] != k for later in entries[i + 1 :]):
            kept.append((k, v))
    return kept


CASES = [
    [("a", "1"), ("b", "2"), ("a", "3")],
    [("a", "1"), ("a", "2"), ("a", "3")],
    [(None, "x"), ("b", "2"), (None, "y"), ("b", None)],
    [("c", "1")],
    [],
    None,
    [("x", "1"), ("y", "2"), ("z", "3"), ("y", "4"), ("x", "5"), ("w", "6")],
]


def test_last_wins_matches_python(spark):
    rows = [(i, c) for i, c in enumerate(CASES)]
    df = spark.createDataFrame(rows, "id int, entries array<struct<key:string,value:string>>")
    out = df.select("id", last_wins(F.col("entries")).alias("kept")).orderBy("id").collect()
    for r in out:
        got = None if r["kept"] is None else [(e["key"], e["value"]) for e in r["kept"]]
        assert got == python_last_wins(CASES[r["id"]]), r["id"]


def test_pairs_to_map_keeps_last_value(spark):
    df = spark.createDataFrame(
        [([("a", "1"), ("b", "2"), ("a", "3"), (None, "9")],)], "entries array<struct<key:string,value:string>>"
    )
    m = df.select(pairs_to_map(F.col("entries")).alias("m")).first()["m"]
    assert m == {"b": "2", "a": "3"}


def test_keyed_map_converts_kept_values_on_both_paths(spark):
    rows = [
        (0, [("a", "1"), ("b", "2")]),
        (1, [("a", "1"), ("b", "2"), ("a", "3")]),
        (2, [("a", "1"), None, ("b", "2")]),
        (3, [(None, "1"), ("b", "2")]),
        (4, []),
        (5, None),
    ]
    df = spark.createDataFrame(rows, "id int, entries array<struct<key:string,value:string>>")
    out = df.select("id", keyed_map(F.col("entries"), convert=lambda v: F.concat(v, F.lit("!"))).alias("m"))
    got = {r["id"]: r["m"] for r in out.collect()}
    assert got == {
        0: {"a": "1!", "b": "2!"},
        1: {"b": "2!", "a": "3!"},
        2: {"a": "1!", "b": "2!"},
        3: {"b": "2!"},
        4: {},
        5: None,
    }
