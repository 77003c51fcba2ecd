"""Change-script jobs against a command-by-command Python replay of the same scripts."""

import json

import pytest
from pyspark.sql import functions as F

from entityflow.operators import scripts as ops
from entityflow.plans import script_jobs as jobs
from entityflow.sources.metadata import Catalog as SparkCatalog
from entityflow.sources.tables import read_table
from tests import script_reference as ref
from tests.helpers import assert_same_bag

ORG = "cedarprod"


def _current(rows):
    """Current records, brute force: {(entity, id): {key: text or None}}."""
    latest = {}
    for r in rows:
        if r["record_id"] is None:
            continue
        k = (r["entity"], r["record_id"])
        latest[k] = max(latest.get(k, r["extracted_at"]), r["extracted_at"])
    base = {}
    for r in rows:
        k = (r["entity"], r["record_id"])
        if r["record_id"] is not None and r["extracted_at"] == latest[k]:
            m = {}
            for e in r["attributes"]:
                m[e["key"]] = None if e["kind"] == "unset" else e["text"]
            base[k] = m
    return base


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request, spark, data_root):
    tables = f"{data_root}/{request.param}"
    cat = SparkCatalog.build(read_table(spark, tables, "org_metadata"))
    attrs = [r.asDict() for r in cat.attributes.where(F.col("org") == ORG).collect()]
    opts = [r.asDict() for r in cat.options.where(F.col("org") == ORG).collect()]
    rcat = ref.Catalog(attrs, opts)
    lines = [(r.script_id, r.seq, r.command) for r in read_table(spark, tables, "script_lines").dropDuplicates(["script_id", "seq"]).collect()]
    validated = ref.validate(lines, rcat)
    recs = [r.asDict(recursive=True) for r in read_table(spark, tables, "entity_records").where(F.col("org") == ORG).collect()]
    return tables, rcat, validated, _current(recs)


def test_validate_commands(spark, world):
    tables, _, validated, _ = world
    expected = [dict(script_id=k[0], seq=k[1], outcome=c["outcome"], reason=c["reason"], script_valid=c["script_valid"]) for k, c in validated.items()]
    assert_same_bag(jobs.validate_commands(spark, tables).collect(), expected)


def test_read_commands(spark, world):
    tables, _, validated, _ = world
    told = ["parsed", "action", "entity", "id", "refid", "description", "ignore", "context"]
    expected = [
        dict(script_id=k[0], seq=k[1], attributes={e["key"]: e["json"] for e in c["attributes"]} if c["has_attributes"] else None, **{n: c[n] for n in told})
        for k, c in validated.items()
    ]
    assert_same_bag(jobs.read_commands(spark, tables).collect(), expected)


def test_numbers_and_texts_of_commands_stay_as_written(spark, scratch):
    # made-up lines: numbers that a reader would rewrite, and JSON that isn't an object
    lines = ['{"action":" Update ","attributes":{"a": 1.50, "b": [1e3, {"c" : "\\u00e9 1.0"}], "a": -0}, "id": 7, "ignore": "yes"}', "[1]", '{"a":NaN}', "", None, '{"context": {}}']
    spark.createDataFrame([("s", k, line) for k, line in enumerate(lines)], "script_id string, seq bigint, command string").write.parquet(f"{scratch}/script_lines.parquet")
    got = {r.seq: r for r in jobs.read_commands(spark, scratch).collect()}
    assert got[0].attributes == {"a": "-0", "b": '[1e3,{"c":"é 1.0"}]'}
    assert (got[0].action, got[0].id, got[0].ignore) == ("update", None, False)
    assert [got[k].parsed for k in range(6)] == [True, False, False, False, False, True] and got[5].context == "{}"


def test_checks_of_single_values(spark, world):
    """Unknown attributes, option codes, lookup targets and writable values of all commands, valid or not."""
    tables, rcat, validated, _ = world
    unknown, codes, targets, writable = [], [], [], []
    for (script, seq), c in validated.items():
        if c["entity"] not in rcat.entities or not c["has_attributes"]:
            continue
        for e in c["attributes"]:
            place = dict(script_id=script, seq=seq, attribute=e["key"])
            attr = rcat.attrs.get((c["entity"], e["key"]))
            if attr is None:
                unknown.append(place | {"entity": c["entity"]})
                continue
            writable.append(place | {"valid": ref.valid(e, attr, rcat, c["entity"])})
            if attr["type"] in ref.OPTIONS and e["jtype"] == "string":
                code = rcat.first.get((c["entity"], e["key"], e["text"]))
                choices = ",".join(rcat.labels[(c["entity"], e["key"])]) if code is None else None
                codes.append(place | dict(label=e["text"], code=code, choices=choices))
            if attr["type"] in ref.LOOKUPS:
                targets.append(place | dict(zip(["status", "id", "target"], ref.lookup(e, attr))))
    assert unknown and codes and targets and writable
    assert_same_bag(jobs.find_unknown_attributes(spark, tables).collect(), unknown)
    assert_same_bag(jobs.label_to_code(spark, tables).collect(), codes)
    assert_same_bag(jobs.resolve_lookup_target(spark, tables).collect(), targets)
    assert_same_bag(jobs.coerce_values(spark, tables).collect(), writable)


def test_resolve_refids(spark, world):
    tables, rcat, validated, _ = world
    expected = []
    by_script = {}
    for k in sorted(validated):
        c = validated[k]
        if c["outcome"] == "ok" and c["script_valid"]:
            by_script.setdefault(k[0], []).append(c)
    for cmds in by_script.values():
        expected += [dict(zip(["script_id", "seq", "field", "written", "resolved"], r)) for r in ref.resolve_script(cmds, rcat)[2]]
    assert_same_bag(jobs.resolve_refids(spark, tables).collect(), expected)


def test_apply_script_equals_sequential_replay(spark, world):
    tables, rcat, validated, base = world
    final, _, _, _, _ = ref.replay(validated, rcat, base)
    expected = [
        dict(entity=k[0], record_id=k[1], deleted=v is None, attrs=v) for k, v in final.items()
    ]
    assert_same_bag(jobs.apply_script(spark, tables).collect(), expected)


def test_apply_batch_equals_sequential_replay(spark, world):
    tables, rcat, validated, base = world
    _, _, statuses, _, _ = ref.replay(validated, rcat, base, stop_on_failure=False, valid_only=False)
    expected = []
    for k, c in validated.items():
        if c["outcome"] == "error":
            st = ("invalid", None)
        elif c["outcome"] == "ignored":
            st = ("ignored", None)
        elif c["outcome"] == "skipped" or c["action"] == "callback":
            st = ("skipped", None)
        else:
            st = statuses[k]
        expected.append(dict(script_id=k[0], seq=k[1], status=st[0], id=st[1]))
    assert_same_bag(jobs.apply_batch(spark, tables).collect(), expected)


def test_run_change_script(spark, world):
    tables, rcat, validated, base = world
    _, _, _, stops, applied = ref.replay(validated, rcat, base)
    per = {}
    for (sid, _), c in validated.items():
        p = per.setdefault(sid, dict(script_id=sid, commands=0, errors=0))
        p["commands"] += 1
        p["errors"] += c["outcome"] == "error"
    for sid, p in per.items():
        p["valid"] = p["errors"] == 0
        p["applied"] = applied.get(sid, 0) if p["valid"] else 0
        p["stopped_at"] = stops.get(sid) if p["valid"] else None
    assert_same_bag(jobs.run_change_script(spark, tables).collect(), list(per.values()))


def test_create_update_delete_records(spark, world):
    tables, rcat, validated, base = world
    creates, updates, deletes = [], {}, set()
    by_script = {}
    for k in sorted(validated):
        c = validated[k]
        if c["outcome"] == "ok" and c["script_valid"]:
            by_script.setdefault(k[0], []).append(c)
    for sid in sorted(by_script):
        cmds = by_script[sid]
        ids, lookups, _ = ref.resolve_script(cmds, rcat)
        for c in cmds:
            rid = ids.get(c["seq"])
            if c["action"] == "create":
                for e in c["attributes"]:
                    a = rcat.attrs[(c["entity"], e["key"])]
                    creates.append(dict(entity=c["entity"], record_id=rid, attribute=e["key"], text=ref.value_text(e, a, c, lookups, rcat)))
            elif c["action"] == "update" and (c["entity"], rid) in base:
                for e in c["attributes"]:
                    a = rcat.attrs[(c["entity"], e["key"])]
                    updates[(c["entity"], rid, e["key"])] = ref.value_text(e, a, c, lookups, rcat)
            elif c["action"] == "delete" and (c["entity"], rid) in base:
                deletes.add((c["entity"], rid))
    assert_same_bag(jobs.create_records(spark, tables).collect(), creates)
    assert_same_bag(
        jobs.update_records(spark, tables).collect(),
        [dict(entity=k[0], record_id=k[1], attribute=k[2], text=v) for k, v in updates.items()],
    )
    assert_same_bag(jobs.delete_records(spark, tables).collect(), [dict(entity=e, record_id=r) for e, r in deletes])


def test_contested_records_equal_a_per_record_tally(spark, world):
    tables, rcat, validated, _ = world
    by_script = {}
    for k in sorted(validated):
        c = validated[k]
        if c["outcome"] == "ok" and c["script_valid"]:
            by_script.setdefault(k[0], []).append(c)
    tally = {}
    for sid, cmds in by_script.items():
        ids, _, _ = ref.resolve_script(cmds, rcat)
        for c in cmds:
            if c["action"] not in ("create", "update", "delete") or ids.get(c["seq"]) is None:
                continue
            t = tally.setdefault((c["entity"], ids[c["seq"]]), {"scripts": set(), "commands": 0, "actions": set()})
            t["scripts"].add(sid)
            t["commands"] += 1
            t["actions"].add(c["action"])
    expected = [
        dict(
            entity=k[0], record_id=k[1], scripts=len(t["scripts"]), commands=t["commands"],
            first_script=min(t["scripts"]), last_script=max(t["scripts"]), actions=sorted(t["actions"]),
        )
        for k, t in tally.items()
        if len(t["scripts"]) >= 2
    ]
    assert_same_bag(jobs.contested_records(spark, tables).collect(), expected)


def _landed(spark, folder, lines, records):
    """Made-up tables for the script jobs: accounts only, with their ids and names."""
    def texts(*names):
        return "".join(
            f"<AttributeMetadata><LogicalName>{n}</LogicalName><AttributeType>{t}</AttributeType><IsValidForRead>true</IsValidForRead></AttributeMetadata>"
            for n, t in names
        )

    xml = (
        "<EntityMetadata><LogicalName>account</LogicalName><SchemaName>Account</SchemaName><PrimaryIdAttribute>accountid</PrimaryIdAttribute>"
        f"<Attributes>{texts(('accountid', 'Uniqueidentifier'), ('name', 'String'))}</Attributes></EntityMetadata>"
    )
    spark.createDataFrame([(ORG, "2026-01-01", xml)], "org string, retrieved_at string, xml string").withColumn("retrieved_at", F.col("retrieved_at").cast("timestamp")).write.parquet(f"{folder}/org_metadata.parquet")
    spark.createDataFrame(lines, "script_id string, seq bigint, command string").write.parquet(f"{folder}/script_lines.parquet")
    entry = "array<struct<key:string,kind:string,text:string,type:string,target:string>>"
    rows = [(ORG, "account", i, [("accountid", "typed", i, "guid", None), ("name", "typed", i, "string", None)]) for i in records]
    made = spark.createDataFrame(rows, f"org string, entity string, record_id string, attributes {entry}")
    made.select("*", F.array().cast("array<struct<key:string,value:string>>").alias("formatted"), F.lit("2026-01-01").cast("timestamp").alias("extracted_at")).write.parquet(f"{folder}/entity_records.parquet")


def _command(action, record=None, **more):
    fields = {"action": action, "entity": "account", **({"id": record} if record else {}), **more}
    return json.dumps(fields | ({"attributes": {"name": "new"}} if action in ("create", "update") else {}))


def test_chain_of_dependent_scripts_takes_one_more_look(spark, scratch, monkeypatch):
    """Each script deletes a record unless the one before stopped it: every second one goes through."""
    lines = [("s000", 1, _command("delete", "r0"))]
    for k in range(1, 101):
        # fails if the script before has deleted r(k-1); otherwise goes on to delete rk
        lines += [(f"s{k:03}", 1, _command("update", f"r{k - 1}")), (f"s{k:03}", 2, _command("delete", f"r{k}"))]
    _landed(spark, scratch, lines, [f"r{k}" for k in range(101)])
    looks = []
    judge = ops.liveness
    monkeypatch.setattr(ops, "liveness", lambda *a: looks.append(1) or judge(*a))
    expected = {f"r{k}" for k in range(0, 101, 2)}
    got = {r.record_id: r.deleted for r in jobs.apply_script(spark, scratch).collect()}
    assert {r for r, deleted in got.items() if deleted} == expected and len(looks) <= 3
    # too many for one task: the same by rounds
    run = jobs.ScriptRun(spark, scratch)
    cmds, _ = run.ordered_changes()
    short = cmds.where("script_id < 's012'")
    together, by_rounds = (sorted(map(tuple, ops.find_stops(short, run.base_ids(), most).collect())) for most in (10**6, 5))
    assert together == by_rounds == [(f"s{k:03}", 1) for k in range(1, 12, 2)]


def test_create_defines_its_refid_even_if_built_in(spark, scratch):
    lines = [
        ("s", 1, _command("update", "r0")), ("s", 2, _command("create", refid="lastupdatedid")), ("s", 3, _command("update", "$lastupdatedid")),
        ("s", 4, _command("delete", "$lastupdatedid")), ("s", 5, _command("create", refid="lastdeletedid")), ("s", 6, _command("delete", "$lastdeletedid")),
    ]
    _landed(spark, scratch, lines, ["r0"])
    got = {r.seq: r.resolved for r in jobs.resolve_refids(spark, scratch).collect()}
    made, other = ref.create_id("s", 2), ref.create_id("s", 5)
    assert got == {1: "r0", 3: made, 4: made, 6: other}


def test_callbacks_see_what_earlier_ones_added(spark, scratch):
    def check(callbacks):
        """Counts callbacks on; one that wants a number passes only if it was told that number."""
        told = F.coalesce(F.col("carried")["steps"].cast("int"), F.lit(0))
        wanted = F.get_json_object("context", "$.after").cast("int")
        return callbacks.select("script_id", "seq", F.coalesce(wanted == told, F.lit(True)).alias("passed"), F.create_map(F.lit("steps"), (told + 1).cast("string")).alias("added"))

    def callback(**context):
        return _command("callback", context={"entity": "account", **context})

    lines = [("a", 1, callback()), ("a", 2, callback()), ("a", 3, _command("delete", "r0")), ("a", 4, callback(after=2)), ("a", 5, callback(after=7)), ("a", 6, _command("delete", "r1"))]
    lines += [("b", 1, callback(after=0)), ("b", 2, _command("update", "r1")), ("b", 3, callback(steps="own"))]
    _landed(spark, scratch, lines, ["r0", "r1"])
    got = {(r.script_id, r.seq): (r.live_count, r.passed, json.loads(r.context).get("steps")) for r in jobs.script_checkpoints(spark, scratch, check).collect()}
    assert got == {("a", 1): (2, True, "1"), ("a", 2): (2, True, "2"), ("a", 4): (1, True, "3"), ("a", 5): (1, False, "3"), ("b", 1): (1, True, "1"), ("b", 3): (1, True, "2")}
