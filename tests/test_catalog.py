import pytest
from pyspark.sql import functions as F

from entityflow.plans import catalog_jobs as jobs
from entityflow.sources.metadata import Catalog, read_relationships
from entityflow.sources.tables import read_table
from tests import xml_reference as ref
from tests.helpers import assert_same_bag
from tests.typed_reference import LOOKUPS, OPTIONS, TEXTS


@pytest.fixture(scope="module")
def catalog(spark, tables):
    return Catalog.build(read_table(spark, tables, "org_metadata"))


@pytest.fixture(scope="module")
def ref_docs(spark, tables):
    rows = read_table(spark, tables, "org_metadata").collect()
    return ref.current_docs([(r.org, r.retrieved_at, r.xml) for r in rows])


def test_attributes_match_elementtree(catalog, ref_docs):
    assert_same_bag(catalog.attributes.collect(), ref.catalog_attributes(ref_docs))


def test_options_match_elementtree(catalog, ref_docs):
    assert_same_bag(catalog.options.collect(), ref.catalog_options(ref_docs))


def test_relationships_match_elementtree(catalog, ref_docs):
    cols = [
        "org", "entity", "kind", "schema_name", "referenced_entity", "referenced_attribute",
        "referencing_entity", "referencing_attribute", "referenced_nav", "referencing_nav",
    ]
    assert_same_bag(catalog.relationships.select(*cols).collect(), ref.catalog_relationships(ref_docs), cols)


def test_build_catalog_writes_and_counts(spark, tables, ref_docs, scratch):
    parts = {
        "attributes": ref.catalog_attributes(ref_docs), "options": ref.catalog_options(ref_docs), "relationships": ref.catalog_relationships(ref_docs),
    }
    expected = []
    for (org, entity), doc in ref_docs.items():
        counts = {name: sum((r["org"], r["entity"]) == (org, entity) for r in rows) for name, rows in parts.items()}
        expected.append(dict(org=org, entity=entity, schema_name=ref.text(doc, "SchemaName"), primary_id=ref.text(doc, "PrimaryIdAttribute"), **counts))
    for _ in range(2):  # the second catalog replaces the first
        assert_same_bag(jobs.build_catalog(spark, tables, target=scratch).collect(), expected)
    with open(f"{scratch}/CURRENT", encoding="utf-8") as f:
        version = f.read().strip()
    for name, rows in parts.items():
        written = spark.read.parquet(f"{version}/{name}")
        assert_same_bag(written.collect(), rows, written.columns)


def test_attribute_manifest(spark, tables, ref_docs, scratch):
    kept = sorted(
        (a["entity"], a["attribute"]) for a in ref.catalog_attributes(ref_docs) if a["org"] == "cedarprod" and a["valid_for_read"] and not a["is_logical"]
    )
    rows = jobs.write_attribute_manifest(spark, tables, target=scratch).collect()
    assert_same_bag(rows, [dict(entity=e, attribute=a, download="y") for e, a in kept])
    with open(f"{scratch}/attributes.csv", encoding="utf-8") as f:
        assert f.read().splitlines() == ["entity, attribute, download", *(f"{e},{a},y" for e, a in kept)]


def test_mapping_table(spark, tables, ref_docs):
    plain = {"Integer": "int", "BigInt": "bigint", "Double": "double", "Money": "decimal(19,4)", "Boolean": "boolean", "DateTime": "timestamp"}
    expected = []

    def column(name, kind, attribute=None, source="value", literal=None):
        expected.append(dict(position=len(expected), column_name=name, spark_type=kind, source_attribute=attribute, source=source, literal=literal))

    for a in sorted(ref.catalog_attributes(ref_docs), key=lambda a: a["attribute"]):
        if (a["org"], a["entity"]) != ("cedarprod", "contact") or not a["valid_for_read"] or a["is_logical"] or a["type"] == "Virtual":
            continue
        name, kind = a["attribute"], a["type"]
        if kind in OPTIONS:
            column(name, "int", name)
            column(f"{name}_label", "string", name, "display")
        elif kind in LOOKUPS:
            only = a["targets"][0] if len(a["targets"] or []) == 1 else None
            column(name, "string", name)
            column(f"{name}_target", "string", name, "literal" if only else "target", only)
        elif kind == "Decimal":
            column(name, f"decimal(38,{10 if a['precision'] is None else a['precision']})", name)
        else:
            column(name, "string" if kind in TEXTS else plain[kind], name)
    column("auto_id", "bigint", source="identity")
    assert_same_bag(jobs.mapping_table(spark, tables).collect(), expected)


def test_latest_document_wins(catalog):
    # cedarprod's contact was downloaded twice; the later document has one more attribute
    attrs = {r.attribute for r in catalog.attributes.where("org='cedarprod' and entity='contact'").collect()}
    assert "new_loyaltytier" in attrs
    assert catalog.entities.groupBy("org", "entity").count().where("count > 1").count() == 0


def test_undeclared_prefixes_decode(spark):
    # made-up picklist attribute document using prefixes it never declares
    doc = (
        "<c:EntityMetadata><c:LogicalName>systemform</c:LogicalName><c:PrimaryIdAttribute>formid"
        "</c:PrimaryIdAttribute><c:Attributes><c:AttributeMetadata><c:AttributeOf i:nil=\"true\"/>"
        "<c:AttributeType>Picklist</c:AttributeType><c:ColumnNumber>31</c:ColumnNumber>"
        "<c:IsPrimaryId>false</c:IsPrimaryId><c:IsValidForRead>true</c:IsValidForRead>"
        "<c:IsLogical>false</c:IsLogical><c:LogicalName>formactivationstate</c:LogicalName>"
        "<c:OptionSet><c:IsGlobal>false</c:IsGlobal><c:Name>systemform_formactivationstate</c:Name>"
        "<c:Options><c:OptionMetadata><c:Label><a:UserLocalizedLabel><a:Label>Inactive</a:Label>"
        "</a:UserLocalizedLabel></c:Label><c:Value>0</c:Value></c:OptionMetadata><c:OptionMetadata>"
        "<c:Label><a:UserLocalizedLabel><a:Label>Active</a:Label></a:UserLocalizedLabel></c:Label>"
        "<c:Value>1</c:Value></c:OptionMetadata></c:Options></c:OptionSet></c:AttributeMetadata>"
        "</c:Attributes></c:EntityMetadata>"
    )
    df = spark.createDataFrame([("o", "2024-01-01 00:00:00", doc)], "org string, retrieved_at string, xml string")
    df = df.withColumn("retrieved_at", F.to_timestamp("retrieved_at"))
    cat = Catalog.build(df)
    a = cat.attributes.first()
    assert (a.attribute, a.type, a.column_number, a.attribute_of, a.valid_for_read) == (
        "formactivationstate", "Picklist", 31, None, True)
    opts = [(r.position, r.label, r.code) for r in cat.options.orderBy("position").collect()]
    assert opts == [(0, "Inactive", 0), (1, "Active", 1)]


def test_relationship_elements_of_any_name():
    xml = """<m:EntityMetadata><m:OneToManyRelationships><m:Link><SchemaName> a &amp; &lt;b </SchemaName><ReferencedEntity>x</ReferencedEntity>
    <Deep><SchemaName>no</SchemaName></Deep></m:Link><Other/></m:OneToManyRelationships><ManyToManyRelationships><Link><SchemaName>c</SchemaName></Link>
    </ManyToManyRelationships><Attributes><Link><SchemaName>d</SchemaName></Link></Attributes></m:EntityMetadata>"""
    got = [(r["kind"], r["ordinal"], r["schema_name"], r["referenced_entity"]) for r in read_relationships(xml)]
    assert got == [("one_to_many", 0, " a & <b ", "x"), ("one_to_many", 1, "", ""), ("many_to_many", 0, "c", "")]
    assert read_relationships("<a><b></a>") == []
