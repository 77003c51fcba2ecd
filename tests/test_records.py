"""Record jobs against plain-Python readings of the same contracts."""

import csv
import datetime as dt
import io
import json
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from entityflow.plans import record_jobs as jobs
from entityflow.plans import replica_jobs
from entityflow.sources.metadata import Catalog
from entityflow.sources.tables import read_table
from tests.helpers import assert_same_bag
from tests.typed_reference import columns

ORG = "cedarprod"


def clean(t):
    """The CSV cleaning rule, step by step."""
    if t is None:
        return None
    t = t.replace("\\", "").replace('"', "").replace("\r", "")
    t = t.replace("\n", "\\n")
    t = "".join(ch for ch in t if ord(ch) <= 0xFFFF)
    if "," in t:
        t = '"' + t + '"'
    return t.strip("".join(chr(i) for i in range(0x21)))


def _key(r):
    return repr((r["record_id"], r["attributes"], r["formatted"], r["extracted_at"]))


def current(rows):
    distinct = {_key(r): r for r in rows}.values()
    latest = {}
    for r in distinct:
        if r["record_id"] is not None:
            latest[r["record_id"]] = max(latest.get(r["record_id"], r["extracted_at"]), r["extracted_at"])
    return [r for r in distinct if r["record_id"] is None or r["extracted_at"] == latest[r["record_id"]]]


def last(entries, key):
    found = [e for e in entries if e["key"] == key]
    return found[-1] if found else None


def display(rec, key):
    found = [f for f in rec["formatted"] if f["key"] == key]
    return found[-1]["value"] if found else None


@pytest.fixture(scope="module")
def world(spark, data_root):
    tables = f"{data_root}/sf0.01"
    cat = Catalog.build(read_table(spark, tables, "org_metadata"))
    attrs = [r.asDict() for r in cat.attributes.where(F.col("org") == ORG).collect()]
    opts = [r.asDict() for r in cat.options.where(F.col("org") == ORG).collect()]
    rows = [r.asDict(recursive=True) for r in read_table(spark, tables, "entity_records").where(F.col("org") == ORG).collect()]
    by_entity = {}
    for r in rows:
        by_entity.setdefault(r["entity"], []).append(r)
    return tables, attrs, opts, {e: current(v) for e, v in by_entity.items()}


def retrievable(attrs, entity):
    return sorted((a for a in attrs if a["entity"] == entity and a["valid_for_read"] and not a["is_logical"]), key=lambda a: a["attribute"])


def test_clean_text_examples():
    # made-up texts exercising every cleaning step
    assert clean('say "hi" \\ now') == "say hi  now"
    assert clean("please remove\nme") == "please remove\\nme"
    assert clean("  a, b  ") == '"  a, b  "'
    assert clean(" x\r\n😀 ") == "x\\n"


def test_clean_values_match_rule_and_laws(spark, world):
    tables, _, _, cur = world
    expected = [
        dict(record_id=r["record_id"], key=e["key"], cleaned=clean(e["text"]))
        for r in cur["task"] for e in r["attributes"] if e["kind"] == "typed"
    ]
    actual = jobs.clean_values(spark, tables).collect()
    assert_same_bag(actual, expected)
    for row in actual:
        t = row.cleaned or ""
        assert "\r" not in t and all(ord(c) <= 0xFFFF for c in t)
        inner = t[1:-1] if t.startswith('"') and t.endswith('"') and len(t) >= 2 else t
        assert '"' not in inner
        assert re.fullmatch(r"(?:[^\\]|\\n)*", t, re.S)


def test_render_rows(spark, world):
    tables, attrs, _, cur = world
    names = [a["attribute"] for a in retrievable(attrs, "incident")]
    expected = []
    for r in cur["incident"]:
        parts = []
        for n in names:
            e = last(r["attributes"], n)
            parts.append("\\N" if e is None else "" if e["kind"] == "unset" else clean(e["text"] or ""))
        expected.append(dict(record_id=r["record_id"], line="|".join(parts)))
    assert_same_bag(jobs.render_rows(spark, tables).collect(), expected)


def _expanded(attrs, entity, recs):
    out = []
    for r in recs:
        row = {}
        for a in retrievable(attrs, entity):
            e = last(r["attributes"], a["attribute"])
            has = e is not None and e["kind"] != "unset"
            row[a["attribute"]] = (e["text"] or "") if has else ""
            if a["type"] in ("Lookup", "Customer", "Owner"):
                row[a["attribute"] + "_target"] = (e["target"] or "") if has and e["kind"] == "reference" else ""
        out.append(row)
    return out


def test_expand_values(spark, world):
    tables, attrs, _, cur = world
    assert_same_bag(jobs.expand_values(spark, tables).collect(), _expanded(attrs, "contact", cur["contact"]))


def test_export_csv_reads_back(spark, world, scratch):
    tables, attrs, _, cur = world
    display_types = ("Picklist", "State", "Status", "Money", "Boolean", "DateTime")
    rows = _expanded(attrs, "contact", cur["contact"])
    for row, r in zip(rows, cur["contact"]):
        for a in retrievable(attrs, "contact"):
            if a["type"] in display_types:
                row[a["attribute"] + "_fV"] = display(r, a["attribute"]) or ""
    names = sorted(rows[0])
    text = "\n".join(",".join(clean(row[n]) for n in names) for row in rows)
    expected = [dict(zip(names, v)) for v in csv.reader(io.StringIO(text))]
    for e in expected:
        for n in names:
            e[n] = e.get(n, "")
    df = jobs.export_csv(spark, tables, target=scratch)
    assert df.columns == names
    assert_same_bag(df.collect(), expected)
    with open(f"{scratch}/contact.csv", encoding="utf-8") as f:
        lines = f.read().split("\n")
    assert lines[0] == ",".join(names) and sum(1 for line in lines if line == lines[0]) == 1


def _convert(text, typ, precision):
    if text is None:
        return None, False
    if typ in ("Integer", "BigInt", "Picklist", "State", "Status"):
        bits = 64 if typ == "BigInt" else 32
        if re.fullmatch(r"[+-]?[0-9]+", text) and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1):
            return int(text), False
        return None, True
    if typ in ("Money", "Decimal"):
        scale = 4 if typ == "Money" else (10 if precision is None else precision)
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text):
            return Decimal(text).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP), False
        return None, True
    if typ == "Double":
        return (float(text), False) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text) else (None, True)
    if typ == "Boolean":
        return ({"true": True, "false": False}[text], False) if text in ("true", "false") else (None, True)
    if typ == "DateTime":
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?", text):
            v = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
            if v.tzinfo is None:
                v = v.replace(tzinfo=dt.timezone.utc)
            return v.astimezone(dt.timezone.utc).replace(tzinfo=None), False
        return None, True
    return text, False


def typed_row(r, attrs, entity):
    row = {}
    for a in retrievable(attrs, entity):
        if a["type"] == "Virtual":
            continue
        e = last(r["attributes"], a["attribute"])
        text = e["text"] if e is not None and e["kind"] != "unset" else None
        row[a["attribute"]] = _convert(text, a["type"], a["precision"])[0]
        if a["type"] in ("Lookup", "Customer", "Owner"):
            row[a["attribute"] + "_target"] = e["target"] if text is not None and e["kind"] == "reference" else None
        if a["type"] in ("Picklist", "State", "Status"):
            row[a["attribute"] + "_label"] = display(r, a["attribute"])
    return row


def test_cast_attributes(spark, world):
    tables, attrs, _, cur = world
    expected = [typed_row(r, attrs, "contact") for r in cur["contact"]]
    df = jobs.cast_attributes(spark, tables)
    assert_same_bag(df.collect(), expected, df.columns)


def test_load_replica_numbers_one_typed_row_per_id(spark, world, scratch):
    tables, attrs, _, cur = world
    candidates = {}
    for r in cur["contact"]:
        if r["record_id"] is not None:
            candidates.setdefault(r["record_id"], []).append(typed_row(r, attrs, "contact"))
    df = replica_jobs.load_replica(spark, tables, start=5, target=scratch)
    names = sorted(candidates[next(iter(candidates))][0])
    assert df.columns == [*names, "auto_id"]
    rows = [r.asDict() for r in df.collect()]
    ids = sorted(candidates)
    assert sorted(r["auto_id"] for r in rows) == list(range(5, 5 + len(ids)))
    for r in rows:
        rid = ids[r["auto_id"] - 5]
        got = {k: v for k, v in r.items() if k != "auto_id"}
        assert any(got == c for c in candidates[rid]), rid
    by_id = {r["contactid"]: r for r in rows}
    for rej in spark.read.parquet(f"{scratch}/rejects").collect():
        assert by_id[rej.record_id][rej.attribute] is None


def _values(record):
    return {e["key"]: {k: e[k] for k in ("kind", "text", "type", "target")} for e in record["attributes"]}


def test_projections(spark, world):
    tables, attrs, _, cur = world
    named = [dict(record_id=r["record_id"], attrs={k: v for k, v in _values(r).items() if k in jobs.SELECT_NAMES}) for r in cur["contact"]]
    assert_same_bag(jobs.select_columns(spark, tables).collect(), named)
    readable = {a["attribute"] for a in retrievable(attrs, "account")}
    default = [dict(record_id=r["record_id"], attrs={k: v for k, v in _values(r).items() if k in readable}) for r in cur["account"]]
    assert_same_bag(jobs.select_retrievable(spark, tables).collect(), default)


def test_formatted_values(spark, world):
    tables, attrs, _, cur = world
    shown = [a["attribute"] for a in retrievable(attrs, "contact") if a["type"] in ("Picklist", "State", "Status", "Money", "Boolean", "DateTime")]
    expected = [
        {"contactid": (last(r["attributes"], "contactid") or {"text": None})["text"], **{f"{n}_fV": display(r, n) for n in shown}}
        for r in cur["contact"]
    ]
    assert_same_bag(jobs.formatted_values(spark, tables).collect(), expected)


def test_apply_mapping(spark, world):
    tables, attrs, _, cur = world
    mine = [a for a in attrs if a["entity"] == "account"]
    expected = []
    for r in cur["account"]:
        typed = columns(mine, _values(r), {f["key"]: f["value"] for f in r["formatted"]}, literal_targets=True)
        expected.append({name: value for name, (_, value) in typed.items()})
    assert_same_bag(jobs.apply_mapping(spark, tables).collect(), expected)


def test_processors_change_rows_and_lines(spark, world, scratch):
    tables, attrs, _, cur = world
    names = [a["attribute"] for a in retrievable(attrs, "contact")]
    expected = []
    for r in cur["contact"]:
        mail = (last(r["attributes"], "emailaddress1") or {"text": None})["text"]
        if mail:
            found = [last(r["attributes"], n) for n in names]
            line = ",".join("" if e is None or e["kind"] == "unset" else clean(e["text"] or "") for e in found)
            expected.append(dict(record_id=r["record_id"], line=line, email_normalized=mail.strip(" ").lower()))
    got = jobs.record_processor(spark, tables).collect()
    assert_same_bag(got, expected, ["record_id", "line", "email_normalized"])
    assert len({r.idx for r in got}) == len(got) and max(r.idx for r in got) < len(cur["contact"])
    # a processor may add rows, and sees only those left by drop and take
    twice = jobs.record_processor(spark, tables, drop=5, take=3, processor=lambda rows: rows.union(rows)).collect()
    assert sorted(r.idx for r in twice) == [5, 5, 6, 6, 7, 7]

    lines = jobs.output_processor(spark, tables, target=f"{scratch}/lines").collect()
    told = Counter((r.record_id, json.dumps(json.loads(r.line), sort_keys=True)) for r in lines)
    assert told == Counter(
        (r["record_id"], json.dumps(({"id": r["record_id"]} if r["record_id"] is not None else {}) | {"values": {k: v["text"] for k, v in _values(r).items()}}, sort_keys=True))
        for r in cur["contact"]
    )
    assert Counter(r.value for r in spark.read.text(f"{scratch}/lines").collect()) == Counter(r.line for r in lines)


def test_check_constraints(spark, world):
    tables, attrs, _, cur = world
    limits = {(a["entity"], a["attribute"]): a for a in attrs}
    expected = []
    for entity, recs in cur.items():
        for r in recs:
            for e in r["attributes"]:
                a = limits.get((entity, e["key"]))
                if a is None or e["kind"] == "unset":
                    continue
                t = e["text"] or ""
                base = dict(entity=entity, record_id=r["record_id"], attribute=e["key"], value=e["text"])
                if a["max_length"] is not None and len(t) > a["max_length"]:
                    expected.append(dict(base, rule="max_length"))
                if a["min_length"] and a["min_length"] > 0 and len(t) < a["min_length"]:
                    expected.append(dict(base, rule="min_length"))
                numeric = a["type"] in ("Integer", "BigInt", "Double", "Decimal", "Money")
                if numeric and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t):
                    v = float(t)
                    if a["min_value"] is not None and v < a["min_value"]:
                        expected.append(dict(base, rule="min_value"))
                    if a["max_value"] is not None and v > a["max_value"]:
                        expected.append(dict(base, rule="max_value"))
    assert_same_bag(jobs.check_constraints(spark, tables).collect(), expected)


def test_code_to_label(spark, world):
    tables, attrs, opts, cur = world
    option_attrs = {a["attribute"] for a in attrs if a["entity"] == "incident" and a["type"] in ("Picklist", "State", "Status")}
    first = {}
    for o in sorted((o for o in opts if o["entity"] == "incident"), key=lambda o: o["position"]):
        first.setdefault((o["attribute"], o["code"]), o["label"])
    expected = []
    for r in cur["incident"]:
        seen = {}
        for e in r["attributes"]:
            seen[e["key"]] = e
        for k, e in seen.items():
            if e["kind"] == "option" and k in option_attrs:
                code = int(e["text"]) if e["text"] is not None and re.fullmatch(r"[+-]?[0-9]+", e["text"]) else None
                expected.append(dict(record_id=r["record_id"], attribute=k, code=code, label=first.get((k, code))))
    assert_same_bag(jobs.code_to_label(spark, tables).collect(), expected)


def test_attribute_fill_profile(spark, world):
    tables, attrs, _, cur = world
    expected = []
    for a in attrs:
        if not (a["valid_for_read"] and not a["is_logical"]):
            continue
        recs = cur.get(a["entity"], [])
        filled = sum(1 for r in recs if any(e["key"] == a["attribute"] and e["kind"] != "unset" for e in r["attributes"]))
        expected.append(dict(entity=a["entity"], attribute=a["attribute"], records=len(recs), filled=filled,
                             ratio=filled / len(recs) if recs else None))
    assert_same_bag(jobs.attribute_fill_profile(spark, tables).collect(), expected)


def test_to_attribute_map_and_fill_missing(spark, world):
    tables, attrs, _, cur = world
    expected = []
    for r in cur["incident"]:
        values = {}
        for e in r["attributes"]:
            values[e["key"]] = "" if e["kind"] == "unset" else (e["text"] or "")
        for f in r["formatted"]:
            values[f["key"] + "_formatted"] = f["value"]
        expected.append(dict(record_id=r["record_id"], values=values))
    assert_same_bag(jobs.to_attribute_map(spark, tables).collect(), expected)
    names = [a["attribute"] for a in retrievable(attrs, "contact")]
    filled = []
    for r in cur["contact"]:
        m = {}
        for e in r["attributes"]:
            m[e["key"]] = {k: e[k] for k in ("kind", "text", "type", "target")}
        for n in names:
            m.setdefault(n, {"kind": "unset", "text": "", "type": "", "target": None})
        filled.append(dict(record_id=r["record_id"], attrs=m))
    assert_same_bag(jobs.fill_missing(spark, tables).collect(), filled)


def test_counts_are_stable_across_partitionings(spark, world):
    tables, _, _, cur = world
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(Counter((r.record_id, r.idx) for r in jobs.number_records(spark, tables).collect()))
        assert results[0] == results[1]
        assert sorted(i for _, i in results[0]) == list(range(len(cur["task"])))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
