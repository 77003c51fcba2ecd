"""Catalog jobs: decode metadata documents and derive manifests, mappings and listings.

Each job takes the folder of landed tables and its parameters; defaults are the
parameters of the standard runs.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityflow.operators import catalog as ops
from entityflow.plans.sinks import write_lines
from entityflow.session import work_dir
from entityflow.sources.metadata import Catalog, retrievable
from entityflow.sources.tables import read_table

ATTRIBUTE_COLUMNS = [
    "org", "entity", "attribute", "schema_name", "type", "valid_for_read", "is_primary_id", "is_logical",
    "attribute_of", "column_number", "metadata_id", "format", "max_length", "min_length", "precision",
    "min_value", "max_value", "targets",
]
RELATIONSHIP_COLUMNS = [
    "org", "entity", "kind", "schema_name", "referenced_entity", "referenced_attribute",
    "referencing_entity", "referencing_attribute", "referenced_nav", "referencing_nav",
]


def load_catalog(spark: SparkSession, tables: str) -> Catalog:
    """The current catalog of every org, from the landed metadata documents."""
    return Catalog.build(read_table(spark, tables, "org_metadata"))


def write_catalog(catalog: Catalog, target: str) -> str:
    """Write entities, attributes, options and relationships under ``target``, replacing a
    previous catalog as a whole: a new folder is written, then named in ``CURRENT``."""
    spark = catalog.entities.sparkSession
    version = f"{target}/v-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    catalog.entities.write.mode("overwrite").parquet(f"{version}/entities")
    catalog.attributes.select(*ATTRIBUTE_COLUMNS).write.mode("overwrite").parquet(f"{version}/attributes")
    catalog.options.write.mode("overwrite").parquet(f"{version}/options")
    catalog.relationships.select(*RELATIONSHIP_COLUMNS).write.mode("overwrite").parquet(f"{version}/relationships")
    pointer = spark.createDataFrame([(version,)], "value string")
    write_lines(pointer, f"{target}/CURRENT")
    return version


def build_catalog(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """All metadata documents → the catalog tables; returns one summary row per entity."""
    catalog = load_catalog(spark, tables)
    write_catalog(catalog, target or work_dir(spark, "catalog"))
    return ops.catalog_summary(catalog)


def catalog_attributes(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """One row per attribute of the current catalog; the entities table is written beside it."""
    catalog = load_catalog(spark, tables)
    out = target or work_dir(spark, "catalog-attributes")
    catalog.entities.write.mode("overwrite").parquet(f"{out}/entities")
    attrs = catalog.attributes.select(*ATTRIBUTE_COLUMNS)
    attrs.write.mode("overwrite").parquet(f"{out}/attributes")
    return attrs


def catalog_options(spark: SparkSession, tables: str) -> DataFrame:
    """Every option of every Picklist, State and Status attribute, in document order."""
    return load_catalog(spark, tables).options


def catalog_relationships(spark: SparkSession, tables: str) -> DataFrame:
    """Relationships declared by each current catalog document."""
    return load_catalog(spark, tables).relationships.select(*RELATIONSHIP_COLUMNS)


SELECT_PATTERNS = ["ACCOUNT", " contact ", "#task", "", "   ", "sales(order)?", "new_.*"]


def select_entities(
    spark: SparkSession, tables: str, org: str = "alderprod", patterns: Sequence[str] = SELECT_PATTERNS
) -> DataFrame:
    """Entities of one org whose logical names fully match any case-insensitive pattern."""
    return ops.select_entities(load_catalog(spark, tables), org, patterns)


def write_attribute_manifest(
    spark: SparkSession, tables: str, org: str = "cedarprod", target: str | None = None
) -> DataFrame:
    """Write ``attributes.csv`` listing every retrievable attribute of the org, marked ``y``."""
    rows = ops.attribute_manifest(load_catalog(spark, tables), org)
    out = target or work_dir(spark, "manifest")
    lines = rows.orderBy("entity", "attribute").select(
        F.concat_ws(",", "entity", "attribute", "download").alias("value")
    )
    write_lines(lines, f"{out}/attributes.csv", header="entity, attribute, download")
    return rows


def mapping_table(spark: SparkSession, tables: str, org: str = "cedarprod", entity: str = "contact") -> DataFrame:
    """One row per replica column of an entity: name, Spark type and what feeds it."""
    attrs = load_catalog(spark, tables).entity_attributes(org, entity)
    rows = ops.mapping_rows(attrs)
    return spark.createDataFrame(
        [(r["position"], r["column_name"], r["spark_type"], r["source_attribute"], r["source"], r["literal"]) for r in rows],
        "position int, column_name string, spark_type string, source_attribute string, source string, literal string",
    )


def relationship_edges(
    spark: SparkSession,
    tables: str,
    org: str = "alderprod",
    includes: Sequence[str] = (),
    excludes: Sequence[str] = ("Team", "Business.*"),
) -> DataFrame:
    """Diagram edges for entities passing include and exclude patterns, loops collapsed."""
    return ops.relationship_edges(load_catalog(spark, tables), org, includes, excludes)


def relationship_counts(spark: SparkSession, tables: str, org: str = "birchuat") -> DataFrame:
    """Declared relationships per entity and kind, zeros included."""
    return ops.relationship_counts(load_catalog(spark, tables), org)


def data_dictionary(
    spark: SparkSession, tables: str, org: str = "alderprod", entities: Sequence[str] | None = None,
    target: str | None = None,
) -> DataFrame:
    """Metadata listing per entity; written as one text file per org."""
    listing = ops.data_dictionary(load_catalog(spark, tables), org, entities)
    out = target or work_dir(spark, "dictionary")
    lines = listing.orderBy("entity", "section", "position").select(
        F.concat_ws("\t", "entity", "section", "position", "item").alias("value")
    )
    write_lines(lines, f"{out}/{org}.txt", header="entity\tsection\tposition\titem")
    return listing


MANIFEST_LIST = ["task.subject", "account.numberofemployees"]


def manifest_pairs(manifest_lines: DataFrame, org: str, file_name: str) -> DataFrame:
    """Selected ``(entity, attribute)`` pairs of one manifest file.

    The header (line 1), blank and ``#`` lines are skipped; fields are split at commas,
    trimmed, stripped of one pair of surrounding quotes; entity and attribute are
    lower-cased; a line is selected when it has three fields and the third is ``y``.
    """
    lines = (
        manifest_lines.where((F.col("org") == org) & (F.col("file_name") == file_name))
        .dropDuplicates(["org", "file_name", "line_no"])
        .where((F.col("line_no") != 1) & ~F.col("line").rlike(r"^\s*$") & ~F.col("line").startswith("#"))
    )

    def clean(x):
        t = F.regexp_replace(x, r"^\s+|\s+$", "")
        quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
        return F.when(quoted, t.substr(F.lit(2), F.length(t) - 2)).otherwise(t)

    fields = F.transform(F.split(F.col("line"), ",", -1), clean)
    return (
        lines.select(fields.alias("f"))
        .where((F.size("f") == 3) & (F.lower(F.col("f")[2]) == "y"))
        .select(F.lower(F.col("f")[0]).alias("entity"), F.lower(F.col("f")[1]).alias("attribute"))
        .distinct()
    )


def select_by_manifest(
    spark: SparkSession,
    tables: str,
    org: str = "cedarprod",
    file_name: str = "attributes.csv",
    names: Sequence[str] = MANIFEST_LIST,
) -> DataFrame:
    """Attributes to download: an explicit ``entity.attribute`` list united with the
    manifest lines marked ``y``, restricted to retrievable catalog attributes."""
    catalog = load_catalog(spark, tables)
    listed = spark.createDataFrame(
        [tuple(n.split(".", 1)) for n in names if "." in n], "entity string, attribute string"
    ).distinct()
    manifest = manifest_pairs(read_table(spark, tables, "manifest_lines"), org, file_name)
    pairs = (
        listed.withColumn("from_list", F.lit(True))
        .join(manifest.withColumn("from_manifest", F.lit(True)), ["entity", "attribute"], "full")
        .select(
            "entity",
            "attribute",
            F.coalesce("from_list", F.lit(False)).alias("from_list"),
            F.coalesce("from_manifest", F.lit(False)).alias("from_manifest"),
        )
    )
    allowed = retrievable(catalog.attributes.where(F.col("org") == org)).select("entity", "attribute")
    return pairs.join(allowed, ["entity", "attribute"], "left_semi")
