"""The Merkle manifest against a plain reading of its rule."""

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from entityflow.llm import jobs


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(*fields) -> str:
    return _hash(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """Root and, per leaf, its (slot, run) on each level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for leaf, place in enumerate(places):
            paths[leaf].append((place % 16, runs[place // 16]))
        nodes, places = [_hash(*run) for run in runs], [p // 16 for p in places]
    return nodes[0], paths


def expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["source"]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: r["doc_id"])
        trees[name] = _tree([_leaf(*(r[c] for c in ("doc_id", "source", "lang", "n_chars", "text"))) for r in groups[name]])
    root, tops = _tree([trees[name][0] for name in names])
    for name, top in zip(names, tops, strict=True):
        for row, path in zip(groups[name], trees[name][1], strict=True):
            leaf = _leaf(*(row[c] for c in ("doc_id", "source", "lang", "n_chars", "text")))
            folded = _leaf(*(row[c] for c in ("doc_id", "source", "lang", "n_chars", "copy_text")))
            told = ""
            for slot, run in path + top:
                told += "".join(run[:slot] + run[slot + 1 :])
                folded = _hash(*run[:slot], folded, *run[slot + 1 :])
            yield (row["doc_id"], leaf, trees[name][0], root, _hash(told), folded, folded == root)


def _rows(sizes: dict) -> list[dict]:
    out = []
    for source, size in sizes.items():
        for _ in range(size):
            i = len(out) * 7 % 1009
            text = None if i % 11 == 0 else f"Größe {i}" * (i % 3)
            out.append({"doc_id": i, "source": source, "lang": None if i % 5 == 0 else "de", "n_chars": i * 10**9, "text": text,
                        "copy_text": text and (text.lower() if i % 4 == 0 else text), "path": "an extra column", "idx": i})
    return out


SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, copy_text string, path string, idx int"


def test_proofs_of_groups_of_many_sizes(spark):
    for sizes in ({None: 3, "": 1, "a": 273, "b": 16, "é": 17, "z": 256}, {f"s{i}": 1 for i in range(20)}, {"one": 1}, {None: 18}):
        rows = _rows(sizes)
        got = jobs.verify_copies(spark.createDataFrame(rows, SCHEMA)).collect()
        assert sorted(map(tuple, got)) == sorted(expected(rows))


def test_no_rows_and_repeated_rows(spark):
    rows = spark.createDataFrame(_rows({"a": 20}), SCHEMA)
    assert jobs.verify_copies(rows.limit(0)).isEmpty()
    repeated = rows.union(rows).withColumn("doc_id", F.when(F.col("doc_id") > 50, F.col("doc_id"))).withColumn("copy_text", F.col("text"))
    got = jobs.verify_copies(repeated).collect()
    assert len(got) == 40 and all(r.verified for r in got) and len({r.root for r in got}) == 1
