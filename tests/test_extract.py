"""Page, key and catalog-derived jobs against plain-Python readings of the contracts."""

import re

import pytest
from pyspark.sql import functions as F
from entityflow.plans import catalog_jobs, extract_jobs
from entityflow.sources.metadata import Catalog
from entityflow.sources.tables import read_table
from tests import xml_reference as ref
from tests.helpers import assert_same_bag


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request, spark, data_root):
    tables = f"{data_root}/{request.param}"
    cat = Catalog.build(read_table(spark, tables, "org_metadata"))
    pages = [r.asDict() for r in read_table(spark, tables, "response_pages").collect()]
    pks = {(r.org, r.entity): r.primary_id for r in cat.entities.collect()}
    decoded = ref.decode_pages(pages, pks)
    keys = [r.asDict() for r in read_table(spark, tables, "key_lines").collect()]
    return tables, cat, pages, decoded, keys


def kept_keys(keys, org, entity):
    seen = {}
    for k in keys:
        if k["org"] == org and k["entity"] == entity:
            seen[(k["org"], k["file_name"], k["line_no"])] = k
    return [k for k in seen.values() if k["line"] is not None and k["line"].strip() != "" and not k["line"].startswith("#")]


def selected(cat, org, patterns):
    pats = [p.strip() for p in patterns if p.strip() and not p.strip().startswith("#")]
    names = [r.entity for r in cat.entities.where(F.col("org") == org).collect()]
    return [n for n in names if not pats or any(re.fullmatch(p, n, re.I) for p in pats)]


def test_select_entities(spark, world):
    tables, cat, *_ = world
    pks = {r.entity: r.primary_id for r in cat.entities.where("org = 'alderprod'").collect()}
    expected = [dict(org="alderprod", entity=n, primary_id=pks[n]) for n in selected(cat, "alderprod", catalog_jobs.SELECT_PATTERNS)]
    assert_same_bag(catalog_jobs.select_entities(spark, tables).collect(), expected)


def test_count_entities(spark, world):
    tables, cat, _, decoded, _ = world
    names = selected(cat, "alderprod", extract_jobs.COUNT_PATTERNS)
    expected = [dict(entity=n, count=sum(1 for d in decoded if d["org"] == "alderprod" and d["entity"] == n)) for n in sorted(names)]
    rows = extract_jobs.count_entities(spark, tables).collect()
    assert [r.asDict() for r in rows] == expected


def test_union_fetch_and_unmatched_keys(spark, world):
    tables, _, _, decoded, keys = world
    contact = [d for d in decoded if d["org"] == "alderprod" and d["entity"] == "contact"]
    assert_same_bag(
        extract_jobs.union_shards(spark, tables).collect(),
        [dict(shard=d["shard"], page_no=d["page_no"], position=d["position"], record_id=d["record_id"], attributes=len(d["attrs"])) for d in contact],
    )
    account = [d for d in decoded if d["org"] == "alderprod" and d["entity"] == "account"]
    kept = kept_keys(keys, "alderprod", "account")
    key_set = {k["line"] for k in kept}
    assert_same_bag(
        extract_jobs.fetch_by_keys(spark, tables).collect(),
        [dict(shard=d["shard"], page_no=d["page_no"], position=d["position"], record_id=d["record_id"]) for d in account if d["record_id"] in key_set],
    )
    ids = {d["record_id"] for d in account}
    assert_same_bag(
        extract_jobs.unmatched_keys(spark, tables).collect(),
        [dict(file_name=k["file_name"], line_no=k["line_no"], key=k["line"]) for k in kept if k["line"] not in ids],
    )


def test_classify_values(spark, world):
    tables, _, _, decoded, _ = world
    counts = {}
    for d in decoded:
        for k, v in d["attrs"].items():
            key = (d["org"], d["entity"], k, v["kind"], v["type"])
            counts[key] = counts.get(key, 0) + 1
    expected = [dict(zip(["org", "entity", "attribute", "kind", "type"], k), n=n) for k, n in counts.items()]
    assert_same_bag(extract_jobs.classify_values(spark, tables).collect(), expected)


def test_audit_page_chain(spark, world):
    tables, _, pages, _, _ = world
    ok = {}
    for p in pages:
        if ref.route_page(p["xml"], p["http_status"])[0] == "ok":
            ok.setdefault((p["org"], p["entity"], p["shard"]), []).append(p)
    expected = []
    for shard, rows in ok.items():
        by_page = {}
        for p in rows:
            by_page.setdefault(p["page_no"], []).append(p)
        top = max(by_page)
        for k in range(1, top + 1):
            if k not in by_page:
                expected.append(dict(zip(["org", "entity", "shard"], shard), issue="missing", page_no=k))
        for k, fetches in by_page.items():
            if len({f["message_id"] for f in fetches}) >= 2:
                expected.append(dict(zip(["org", "entity", "shard"], shard), issue="repeated", page_no=k))
            win = sorted(fetches, key=lambda f: (f["fetched_at"], tuple(-ord(c) for c in f["message_id"])))[-1]
            result = ref.child(ref.child(ref.child(ref.parse(win["xml"]), "Body"), "RetrieveMultipleResponse"), "RetrieveMultipleResult")
            more = ref.bool_text(ref.text(result, "MoreRecords"))
            cookie = ref.text(result, "PagingCookie")
            if more and (cookie is None or cookie.strip() == ""):
                expected.append(dict(zip(["org", "entity", "shard"], shard), issue="no_cookie", page_no=k))
            if k == top and more:
                expected.append(dict(zip(["org", "entity", "shard"], shard), issue="unfinished", page_no=k))
    assert_same_bag(extract_jobs.audit_page_chain(spark, tables).collect(), expected)


def test_decode_results(spark, world):
    tables, *_ = world
    rows = {tuple(sorted(r.asDict().items())): r.asDict() for r in read_table(spark, tables, "execute_responses").collect()}
    expected = []
    for r in rows.values():
        root = ref.parse(r["xml"])
        if root is None or not (200 <= r["http_status"] <= 299):
            continue
        body, header = ref.child(root, "Body"), ref.child(root, "Header")
        result = ref.child(ref.child(body, "ExecuteResponse"), "ExecuteResult")
        if ref.child(body, "Fault") is not None or ref.child(header, "Action") is None or ref.child(header, "RelatesTo") is None:
            continue
        if ref.child(result, "ResponseName") is None:
            continue
        base = dict(message_id=r["message_id"], received_at=r["received_at"], relates_to=ref.text(header, "RelatesTo"),
                    response_name=ref.text(result, "ResponseName"))
        pairs = ref.children(ref.child(result, "Results"), "KeyValuePairOfstringanyType")
        if not pairs:
            expected.append(dict(base, result_key=None, result_value=None))
        for kv in pairs:
            v = ref.child(kv, "value")
            if v is None:
                value = None
            elif ref.child(v, "Id") is not None:
                value = ref.text(v, "Id")
            elif ref.child(v, "Value") is not None:
                value = ref.text(v, "Value")
            else:
                value = v.text or ""
            expected.append(dict(base, result_key=ref.text(kv, "key"), result_value=value))
    assert_same_bag(extract_jobs.decode_results(spark, tables).collect(), expected)


def test_relationship_jobs(spark, world):
    tables, cat, *_ = world
    rels = [r.asDict() for r in cat.relationships.collect()]
    ents = {r.entity: r.schema_name for r in cat.entities.where("org = 'alderprod'").collect()}
    kept = {e for e, s in ents.items() if not any(re.fullmatch(p, s) for p in ("Team", "Business.*"))}
    edges, loops = [], set()
    for r in rels:
        if r["org"] != "alderprod" or r["entity"] not in kept or r["kind"] == "many_to_many":
            continue
        if r["referencing_entity"] in kept and r["referenced_entity"] in kept:
            if r["referencing_entity"] == r["referenced_entity"]:
                loops.add(r["referencing_entity"])
            else:
                edges.append(dict(entity=r["entity"], kind=r["kind"], start=r["referencing_entity"], stop=r["referenced_entity"], label=r["schema_name"]))
    edges += [dict(entity=e, kind=None, start=e, stop=e, label="*") for e in loops]
    assert_same_bag(catalog_jobs.relationship_edges(spark, tables).collect(), edges)
    counts = {e: dict(org="birchuat", entity=e, one_to_many=0, many_to_one=0, many_to_many=0)
              for e in (r.entity for r in cat.entities.where("org = 'birchuat'").collect())}
    for r in rels:
        if r["org"] == "birchuat":
            counts[r["entity"]][r["kind"]] += 1
    assert_same_bag(catalog_jobs.relationship_counts(spark, tables).collect(), list(counts.values()))


def test_data_dictionary(spark, world, scratch):
    tables, cat, *_ = world
    expected = []
    for e in cat.entities.where("org = 'alderprod'").collect():
        expected.append(dict(org="alderprod", entity=e.entity, section=0, position=0, item=e.schema_name))
        for section, kind in ((1, "one_to_many"), (2, "many_to_one"), (3, "many_to_many")):
            rows = sorted((r for r in cat.relationships.collect() if r.org == "alderprod" and r.entity == e.entity and r.kind == kind), key=lambda r: r.ordinal)
            expected += [dict(org="alderprod", entity=e.entity, section=section, position=i, item=r.schema_name) for i, r in enumerate(rows)]
        attrs = sorted((a for a in cat.attributes.collect() if a.org == "alderprod" and a.entity == e.entity), key=lambda a: (a.column_number, a.attribute))
        expected += [dict(org="alderprod", entity=e.entity, section=4, position=i, item=a.attribute) for i, a in enumerate(attrs)]
    assert_same_bag(catalog_jobs.data_dictionary(spark, tables, target=scratch).collect(), expected)
    with open(f"{scratch}/alderprod.txt", encoding="utf-8") as f:
        body = f.read().rstrip("\n").split("\n")
    assert len(body) == len(expected) + 1


def test_select_by_manifest(spark, world):
    tables, cat, *_ = world
    allowed = {(a.entity, a.attribute) for a in cat.attributes.where("org = 'cedarprod' and valid_for_read and not is_logical").collect()}
    lines = {}
    for r in read_table(spark, tables, "manifest_lines").where("org = 'cedarprod' and file_name = 'attributes.csv'").collect():
        lines[r.line_no] = r.line
    manifest = set()
    for no, line in lines.items():
        if no == 1 or line.strip() == "" or line.startswith("#"):
            continue
        fields = []
        for f in line.split(","):
            f = f.strip()
            if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
                f = f[1:-1]
            fields.append(f)
        if len(fields) == 3 and fields[2].lower() == "y":
            manifest.add((fields[0].lower(), fields[1].lower()))
    listed = {tuple(n.split(".", 1)) for n in catalog_jobs.MANIFEST_LIST}
    expected = [dict(entity=e, attribute=a, from_list=(e, a) in listed, from_manifest=(e, a) in manifest)
                for e, a in (listed | manifest) if (e, a) in allowed]
    assert_same_bag(catalog_jobs.select_by_manifest(spark, tables).collect(), expected)


def test_export_entities_writes_one_file_per_entity(spark, world, scratch):
    tables, cat, _, decoded, _ = world
    names = selected(cat, "alderprod", extract_jobs.EXPORT_PATTERNS)
    rows = extract_jobs.export_entities_csv(spark, tables, target=scratch).collect()
    assert {r.entity for r in rows} == set(names)
    for r in rows:
        assert r.error is None
        assert r.rows == sum(1 for d in decoded if d["org"] == "alderprod" and d["entity"] == r.entity)
        with open(f"{scratch}/{r.entity}.csv", encoding="utf-8") as f:
            lines = f.read().rstrip("\n").split("\n")
        assert len(lines) == r.rows + 1
        assert lines[0].split(",") == sorted(lines[0].split(","))


def _lines(path):
    with open(path, encoding="utf-8", newline="") as f:
        return f.read().split("\n")[:-1]


def test_key_files_and_keyed_export(spark, world, scratch):
    tables, _, _, decoded, keys = world
    account = [d["record_id"] for d in decoded if (d["org"], d["entity"]) == ("alderprod", "account")]
    ids = [i for i in account if i is not None]
    with open(f"{scratch}/account.keys", "w", encoding="utf-8") as f:
        f.write("a key file of an earlier run\n")
    assert_same_bag(extract_jobs.write_entity_keys(spark, tables, target=scratch).collect(), [dict(record_id=i) for i in ids])
    assert sorted(_lines(f"{scratch}/account.keys")) == sorted(ids)
    kept = [k["line"] for k in kept_keys(keys, "alderprod", "account")]
    found = sorted(i for i in ids if i in set(kept))
    row = extract_jobs.export_by_key_file(spark, tables, target=scratch).first()
    assert row.asDict() == dict(entity="account", keys=len(kept), distinct_keys=len(set(kept)), rows=len(found))
    header, *lines = _lines(f"{scratch}/account.csv")
    place = header.split(",").index("accountid")
    assert place == 0 and [line.split(",")[place] for line in lines] == found


def test_progress_reports(spark, world, scratch):
    tables, _, _, decoded, _ = world
    total = sum((d["org"], d["entity"]) == ("alderprod", "task") for d in decoded)
    for every in (7, total, total + 1):
        expected = [dict(rows_seen=n, final=False) for n in range(every, total + 1, every)] + [dict(rows_seen=total, final=True)]
        assert_same_bag(extract_jobs.observe_progress(spark, tables, every=every, target=scratch).collect(), expected)
    rows = spark.read.parquet(scratch).select("shard", "page_no", "position", "record_id").collect()
    assert_same_bag(rows, [{k: d[k] for k in ("shard", "page_no", "position", "record_id")} for d in decoded if (d["org"], d["entity"]) == ("alderprod", "task")])


def test_export_quarantines_every_bad_fetch_of_its_entities(spark, world, scratch):
    tables, cat, pages, _, _ = world
    names = set(selected(cat, "alderprod", extract_jobs.EXPORT_PATTERNS))
    extract_jobs.export_entities_csv(spark, tables, target=scratch)
    expected = []
    for p in pages:
        if p["org"] == "alderprod" and p["entity"] in names:
            status, code, message = ref.route_page(p["xml"], p["http_status"])
            if status != "ok":
                expected.append(dict(message_id=p["message_id"], status=status, error_code=code, message=message))
    got = spark.read.parquet(f"{scratch}/_quarantine").select("message_id", "status", "error_code", "message")
    assert_same_bag(got.collect(), expected)
