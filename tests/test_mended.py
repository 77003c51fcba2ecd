"""Cases on the edge of the formats: late files, odd texts, repeated runs, hooks."""

import os
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from entityflow.functions.casts import convert
from entityflow.functions.text import clean_text, like
from entityflow.functions.commands import parse_command
from entityflow.operators.numbering import number_rows
from entityflow.plans import catalog_jobs, extract_jobs, record_jobs, script_jobs
from entityflow.sources import pages as P
from entityflow.sources.metadata import Catalog

# Made-up metadata: a relationship list whose elements have different names.
ENTITY = """<m:EntityMetadata xmlns:m="u"><m:LogicalName>{0}</m:LogicalName><m:ManyToOneRelationships>
<m:ManyToOneRelationshipMetadata><m:SchemaName>first</m:SchemaName></m:ManyToOneRelationshipMetadata>
<m:OneToManyRelationshipMetadata><m:SchemaName>second</m:SchemaName></m:OneToManyRelationshipMetadata>
<m:ManyToOneRelationshipMetadata><m:SchemaName>third</m:SchemaName></m:ManyToOneRelationshipMetadata>
</m:ManyToOneRelationships></m:EntityMetadata>"""


def test_catalog_sees_documents_that_land_later(spark, scratch):
    path = f"{scratch}/org_metadata.parquet"
    for entity in ("account", "contact"):
        row = [("o", ENTITY.format(entity))]
        spark.createDataFrame(row, "org string, xml string").withColumn("retrieved_at", F.current_timestamp()).write.mode("append").parquet(path)
        catalog = Catalog.build(spark.read.parquet(path))
    assert catalog.entities.count() == 2
    names = catalog.relationships.where("entity = 'contact'").orderBy("ordinal").select("schema_name")
    assert [r[0] for r in names.collect()] == ["first", "second", "third"]


def test_texts_with_a_last_line_feed(spark):
    rows = spark.createDataFrame([("12\n", "ren\n", "a  "), ("12", "ren", " a ")], "n string, t string, c string")
    got = rows.select(convert(F.col("n"), "Integer"), like(F.col("t"), "ren"), clean_text(F.col("c"))).collect()
    assert [tuple(r) for r in got] == [(None, False, "a  "), (12, True, "a")]


def test_zoneless_instants_are_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("2024-01-01T05:00:00",), ("2024-01-01T05:00:00Z",)], "t string")
        assert [r[0] for r in rows.select(F.unix_timestamp(convert(F.col("t"), "DateTime"))).collect()] == [1704085200] * 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_halves_of_surrogate_pairs_can_be_written():
    command = parse_command('{"action": "create", "entity": "\\ud800x", "description": "\\ud83d\\ude00"}')
    assert (command["entity"], command["description"]) == ("�x", "\U0001f600")


def test_two_envelopes_are_malformed(spark):
    row = ("o", "e", 1, 1, 200, "m")
    schema = "org string, entity string, shard bigint, page_no int, http_status int, message_id string, xml string"
    one = "<s:Envelope xmlns:s='u'><s:Body/></s:Envelope>"
    pages = spark.createDataFrame([(*row, one), (*row, one + one), (*row, one + "<x/>")], schema).withColumn("fetched_at", F.current_timestamp())
    assert sorted(r.status for r in P.route_faults(pages).collect()) == ["malformed", "malformed", "wrong_shape"]


def test_rows_without_id_spread_over_partitions(spark):
    rows = spark.range(4000).select(F.when(F.col("id") % 10 == 0, F.col("id")).alias("record_id"), F.col("id").alias("other"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_rows(rows, [F.col("record_id").asc_nulls_first()])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(r.idx for r in numbered.select("idx").collect()) == list(range(4000))
    sizes = numbered.where("record_id is null").groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 1


def test_quarantine_holds_one_copy_after_a_second_run(spark, data_root, scratch):
    odd = os.path.join(data_root, "odd")
    counts = []
    for _ in range(2):
        extract_jobs.route_faults(spark, odd, f"{scratch}/bad")
        counts.append(spark.read.parquet(f"{scratch}/bad").count())
    assert counts[0] == counts[1] > 0


def test_export_of_nothing(spark, data_root, scratch):
    done = extract_jobs.export_entities_csv(spark, os.path.join(data_root, "odd"), org="no such org", target=scratch)
    assert done.isEmpty()


def test_request_bodies_are_xml_and_creates_carry_ids(spark, data_root):
    rows = script_jobs.encode_requests(spark, os.path.join(data_root, "odd")).collect()
    services = "{http://schemas.microsoft.com/xrm/2011/Contracts/Services}"
    contracts = "{http://schemas.microsoft.com/xrm/2011/Contracts}"
    for row in rows:
        body = ET.fromstring(row.body)
        assert body.tag == services + row.request
        if row.request == "Create":
            assert body.find(f"{services}entity/{contracts}Id").text == row.id


def test_pre_hook_changes_what_runs(spark, data_root):
    ignored = script_jobs.command_hooks(spark, os.path.join(data_root, "odd"), pre=lambda c: c.withColumn("ignore", F.lit(True)))
    assert ignored.where("status = 'applied'").isEmpty()


def test_catalog_relationships_job(spark, tables):
    assert catalog_jobs.catalog_relationships(spark, tables).count() > 0


def test_dangling_references_equal_a_plain_reading(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in record_jobs.check_references(spark, folder, target=scratch).collect()}
    rows = [r for r in spark.read.parquet(f"{folder}/entity_records.parquet").collect() if r.org == "cedarprod"]
    latest = {}
    for r in rows:
        latest[r.entity, r.record_id] = max(r.extracted_at, latest.get((r.entity, r.record_id), r.extracted_at))
    current = {repr(r): r for r in rows if r.record_id is None or r.extracted_at == latest[r.entity, r.record_id]}.values()
    want = {}
    for r in current:
        for key, e in {a.key: a for a in r.attributes}.items():
            if e.kind == "reference":
                count = want.setdefault((r.entity, key, e.target), [0, 0, set()])
                count[0] += 1
                if e.target is None or e.text is None or (e.target, e.text) not in latest:
                    count[1] += 1
                    count[2] |= {e.text} - {None}
    assert got == {k: (n, lost, len(ids)) for k, (n, lost, ids) in want.items()}
    assert spark.read.parquet(scratch).count() == sum(lost for _, lost, _ in want.values()) > 0


def test_outcomes_tell_what_happened_to_each_command(spark, data_root, scratch, capsys):
    done = script_jobs.run_change_script(spark, os.path.join(data_root, "odd"), target=scratch).collect()
    outcomes = spark.read.parquet(f"{scratch}/outcomes").collect()
    assert len(outcomes) == sum(r.commands for r in done)
    assert sum(o.status == "applied" for o in outcomes) == sum(r.applied for r in done) > 0
    assert sum(o.status == "failed" for o in outcomes) == sum(r.stopped_at is not None for r in done)
    assert len([line for line in capsys.readouterr().out.splitlines() if " command " in line]) == sum(r.errors for r in done)
