"""Entity metadata documents → catalog tables (entities, attributes, options, relationships).

The catalog holds, per (org, entity logical name), only the document with the latest
``retrieved_at``; repeated rows and older downloads are ignored. Every other job joins
to these tables, which are bounded by metadata size, not by data volume.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from xml.parsers import expat

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from entityflow.functions.xml import document, parse_xml, strip_ws, with_parsed, xml_bool
from entityflow.session import work_dir

#: Attribute types whose values are option codes with labels.
OPTION_TYPES = ("Picklist", "State", "Status")
#: Attribute types whose values reference another record.
LOOKUP_TYPES = ("Lookup", "Customer", "Owner")
#: The three relationship lists of an entity document, with the kind each one holds.
RELATIONSHIP_KINDS = (
    ("OneToManyRelationships", "one_to_many"),
    ("ManyToOneRelationships", "many_to_one"),
    ("ManyToManyRelationships", "many_to_many"),
)
#: What a relationship element says, in the catalog's names.
RELATIONSHIP_FIELDS = {
    "SchemaName": "schema_name",
    "ReferencedEntity": "referenced_entity",
    "ReferencedAttribute": "referenced_attribute",
    "ReferencingEntity": "referencing_entity",
    "ReferencingAttribute": "referencing_attribute",
    "ReferencedEntityNavigationPropertyName": "referenced_nav",
    "ReferencingEntityNavigationPropertyName": "referencing_nav",
}


def _s(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


_LABEL = StructType([StructField("UserLocalizedLabel", StructType(_s("Label")))])
_OPTION = StructType([StructField("Label", _LABEL)] + _s("Value"))
_OPTION_SET = StructType(
    _s("Name", "IsGlobal", "OptionSetType")
    + [StructField("Options", StructType([StructField("OptionMetadata", ArrayType(_OPTION))]))]
)
_ATTRIBUTE = StructType(
    _s(
        "MetadataId", "AttributeOf", "AttributeType", "ColumnNumber", "EntityLogicalName",
        "IsLogical", "IsPrimaryId", "IsValidForRead", "LogicalName", "SchemaName", "Format",
        "MaxLength", "MinLength", "Precision", "MinValue", "MaxValue",
    )
    + [
        StructField("Targets", StructType([StructField("string", ArrayType(StringType()))])),
        StructField("OptionSet", _OPTION_SET),
    ]
)
ENTITY_METADATA_SCHEMA = StructType(
    _s("MetadataId", "LogicalName", "SchemaName", "PrimaryIdAttribute")
    + [StructField("Attributes", StructType([StructField("AttributeMetadata", ArrayType(_ATTRIBUTE))]))]
)


def parse_documents(org_metadata: DataFrame) -> DataFrame:
    """Decode every metadata row: ``(org, retrieved_at, xml, doc)``."""
    parsed = parse_xml(F.col("xml"), "EntityMetadata", ENTITY_METADATA_SCHEMA)
    docs = with_parsed(org_metadata.select("org", "retrieved_at", "xml"), "_p", parsed)
    return docs.select("org", "retrieved_at", "xml", document(F.col("_p"), "EntityMetadata").alias("doc"))


def current_documents(org_metadata: DataFrame) -> DataFrame:
    """Per (org, entity), the document with the latest ``retrieved_at``.

    ``(org, entity, retrieved_at, doc, xml)``; exact repeats collapse, and the document text
    breaks a tie so the choice is deterministic.
    """
    docs = parse_documents(org_metadata.select("org", "retrieved_at", "xml").dropDuplicates())
    docs = docs.withColumn("entity", F.col("doc.LogicalName")).where(F.col("entity").isNotNull())
    w = Window.partitionBy("org", "entity").orderBy(F.col("retrieved_at").desc(), F.col("xml"))
    return (
        docs.withColumn("_rank", F.row_number().over(w))
        .where("_rank = 1")
        .select("org", "entity", "retrieved_at", "doc", "xml")
    )


def entities_of(docs: DataFrame) -> DataFrame:
    """``(org, entity, schema_name, primary_id)``, one row per catalog document."""
    return docs.select(
        "org",
        "entity",
        F.col("doc.SchemaName").alias("schema_name"),
        F.col("doc.PrimaryIdAttribute").alias("primary_id"),
    )


def _int(c):
    return strip_ws(c).try_cast("int")


def _double(c):
    return strip_ws(c).try_cast("double")


def attributes_of(docs: DataFrame) -> DataFrame:
    """One row per attribute element of a catalog document, typed as the catalog needs."""
    a = F.col("a")
    attr_type = a.getField("AttributeType")
    blank_of = strip_ws(a.getField("AttributeOf"))
    return docs.select("org", "entity", F.explode("doc.Attributes.AttributeMetadata").alias("a")).select(
        "org",
        "entity",
        a.getField("LogicalName").alias("attribute"),
        a.getField("SchemaName").alias("schema_name"),
        attr_type.alias("type"),
        xml_bool(a.getField("IsValidForRead")).alias("valid_for_read"),
        xml_bool(a.getField("IsPrimaryId")).alias("is_primary_id"),
        xml_bool(a.getField("IsLogical")).alias("is_logical"),
        F.when(blank_of != "", a.getField("AttributeOf")).alias("attribute_of"),
        F.coalesce(_int(a.getField("ColumnNumber")), F.lit(-1)).alias("column_number"),
        a.getField("MetadataId").alias("metadata_id"),
        a.getField("Format").alias("format"),
        _int(a.getField("MaxLength")).alias("max_length"),
        F.when(a.getField("MinLength").isNotNull(), _int(a.getField("MinLength")))
        .when(attr_type.isin("String", "Memo"), F.lit(0))
        .alias("min_length"),
        _int(a.getField("Precision")).alias("precision"),
        _double(a.getField("MinValue")).alias("min_value"),
        _double(a.getField("MaxValue")).alias("max_value"),
        F.coalesce(a.getField("Targets").getField("string"), F.array().cast("array<string>")).alias("targets"),
    )


def options_of(docs: DataFrame) -> DataFrame:
    """Every option of every Picklist, State and Status attribute, in document order."""
    attrs = docs.select("org", "entity", F.explode("doc.Attributes.AttributeMetadata").alias("a")).where(
        F.col("a.AttributeType").isin(*OPTION_TYPES)
    )
    return attrs.select(
        "org",
        "entity",
        F.col("a.LogicalName").alias("attribute"),
        F.col("a.OptionSet.Name").alias("set_name"),
        xml_bool(F.col("a.OptionSet.IsGlobal")).alias("is_global"),
        F.posexplode("a.OptionSet.Options.OptionMetadata").alias("position", "o"),
    ).select(
        "org",
        "entity",
        "attribute",
        "set_name",
        "is_global",
        F.col("position").cast("int").alias("position"),
        _int(F.col("o.Value")).alias("code"),
        F.col("o.Label.UserLocalizedLabel.Label").alias("label"),
    )


def read_relationships(xml: str) -> list[dict]:
    """The elements of a document's relationship lists, whatever their names, in document order.

    Spark's XML reader needs to know the names of elements, hence this small reader.
    """
    kinds, path, found, seen = dict(RELATIONSHIP_KINDS), [], [], Counter()

    def start(name: str, _: dict) -> None:
        path.append(name.rpartition(":")[2])
        if len(path) == 3 and path[1] in kinds:
            kind = kinds[path[1]]
            found.append({"kind": kind, "ordinal": seen[kind], **dict.fromkeys(RELATIONSHIP_FIELDS.values(), "")})
            seen[kind] += 1

    def text(data: str) -> None:
        if len(path) == 4 and path[1] in kinds and path[3] in RELATIONSHIP_FIELDS:
            found[-1][RELATIONSHIP_FIELDS[path[3]]] += data

    parser = expat.ParserCreate("utf-8")  # prefixes need no declaration
    parser.StartElementHandler, parser.CharacterDataHandler = start, text
    parser.EndElementHandler = lambda _: path.pop()
    try:
        parser.Parse(xml.strip().encode(), True)
    except expat.ExpatError:
        return []
    return found


def relationships_of(docs: DataFrame) -> DataFrame:
    """Every relationship element of the three lists, tagged with its kind.

    ``ordinal`` is the element's position within its list. Missing endpoint fields
    become empty strings.
    """
    fields = ",".join(f"{f}:string" for f in RELATIONSHIP_FIELDS.values())
    read = F.udf(lambda xml: read_relationships(xml), f"array<struct<kind:string,ordinal:int,{fields}>>")
    return docs.select("org", "entity", F.explode(read("xml")).alias("r")).select("org", "entity", "r.*")


def retrievable(attributes: DataFrame) -> DataFrame:
    """Attributes a default projection returns: readable and not logical."""
    return attributes.where(F.col("valid_for_read") & ~F.col("is_logical"))


@dataclass
class Catalog:
    """The catalog tables of all orgs, built from one read of the metadata documents.

    Each build reads the documents anew and writes the parsed ones to the shared work
    folder, so that jobs see documents that landed since and the planner knows their size.
    """

    documents: DataFrame
    entities: DataFrame
    attributes: DataFrame
    options: DataFrame
    relationships: DataFrame

    @classmethod
    def build(cls, org_metadata: DataFrame) -> "Catalog":
        spark = org_metadata.sparkSession
        parsed = work_dir(spark, "catalog-documents")
        current_documents(org_metadata).write.parquet(parsed)
        docs = spark.read.parquet(parsed)
        return cls(
            documents=docs,
            entities=entities_of(docs),
            attributes=attributes_of(docs),
            options=options_of(docs),
            relationships=relationships_of(docs),
        )

    def entity_attributes(self, org: str, entity: str) -> list[dict]:
        """One entity's attribute rows, collected to the driver to build its columns.

        Bounded by the entity's metadata, never by data volume.
        """
        rows = (
            self.attributes.where((F.col("org") == org) & (F.col("entity") == entity))
            .orderBy("attribute")
            .collect()
        )
        return [r.asDict() for r in rows]

    def primary_id(self, org: str, entity: str) -> str:
        """The entity's primary-id attribute; ``<entity>id`` when it is not catalogued."""
        row = (
            self.entities.where((F.col("org") == org) & (F.col("entity") == entity))
            .select("primary_id")
            .first()
        )
        return row["primary_id"] if row and row["primary_id"] else f"{entity}id"
