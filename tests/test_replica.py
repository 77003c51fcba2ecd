"""Replica operators on small hand-built change rows."""

import datetime as dt

from pyspark.sql import functions as F

from entityflow.operators import replica as ops
from tests.helpers import assert_same_bag

SCHEMA = "change_seq bigint, contactid string, firstname string, email string, modifiedon timestamp, createdon timestamp"
T1 = dt.datetime(2026, 6, 1, 8, 0)
T2 = dt.datetime(2026, 6, 2, 8, 0)


def _brute_force(rows, data):
    groups = {}
    for r in rows:
        ts = r["modifiedon"] if r["modifiedon"] is not None else r["createdon"]
        groups.setdefault((r["contactid"], ts), []).append(r)
    out = []
    for (key, ts), rs in groups.items():
        contents = {tuple(r[c] for c in data) for r in rs}
        if len(contents) < 2:
            continue
        differ = [c for i, c in enumerate(data) if len({t[i] for t in contents}) > 1]
        seqs = [r["change_seq"] for r in rs]
        out.append(dict(contactid=key, ts=ts, contents=len(contents), first_seq=min(seqs), last_seq=max(seqs), columns=differ))
    return out


def test_version_conflicts_on_odd_rows(spark):
    rows = [
        # same time, a null against a value in one column
        (1, "a", "Ann", None, T1, None),
        (2, "a", "Ann", "ann@x", T1, None),
        # an exact repeat of row 2 under another feed position
        (7, "a", "Ann", "ann@x", T1, None),
        # a later version of the same contact, alone: no conflict
        (3, "a", "Anne", "ann@x", T2, None),
        # modified time missing: the created time is the version
        (4, "b", "Bo", None, None, T1),
        (5, "b", "Bob", None, None, T1),
        # byte-for-byte repeats only: no conflict
        (6, "c", "Cy", "c@x", T1, None),
        (6, "c", "Cy", "c@x", T1, None),
        # no time at all: rows tie on a null version
        (8, "d", "Di", None, None, None),
        (9, "d", "Dee", "d@x", None, None),
    ]
    # a busy contact whose versions differ every other row
    rows += [(100 + i, "hot", f"H{i % 2}", "h@x", T2, None) for i in range(40)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    data = ["firstname", "email", "modifiedon", "createdon"]
    got = ops.version_conflicts(df, ["contactid", *data])
    keys = ["change_seq", "contactid", *data]
    expected = _brute_force([dict(zip(keys, r)) for r in rows], data)
    assert {r.contactid for r in got.collect()} == {"a", "b", "d", "hot"}
    assert_same_bag(got.collect(), expected)
    assert got.where(F.col("contactid") == "a").first().columns == ["email"]
