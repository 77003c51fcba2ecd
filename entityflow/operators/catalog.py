"""Operators over the catalog: entity selection, manifests, mappings, diagrams, listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entityflow.functions.casts import spark_type
from entityflow.sources.metadata import LOOKUP_TYPES, OPTION_TYPES, Catalog, retrievable


def pattern_lines(lines: Sequence[str]) -> list[str]:
    """Usable patterns of a filter file: trimmed; empty, blank and ``#`` lines skipped."""
    out = []
    for line in lines:
        t = (line or "").strip()
        if t and not t.startswith("#"):
            out.append(t)
    return out


def name_matches(name: Column, patterns: Sequence[str], case_sensitive: bool = False) -> Column:
    """``name`` fully matches at least one regex (capture groups allowed)."""
    if not patterns:
        return F.lit(True)
    flags = "" if case_sensitive else "(?iu)"
    cond = F.lit(False)
    for p in patterns:
        cond = cond | name.rlike(f"{flags}^(?:{p})$")
    return cond


def select_entities(catalog: Catalog, org: str, lines: Sequence[str]) -> DataFrame:
    """Entities of ``org`` whose whole logical name matches a pattern, ignoring case; all
    entities when no pattern is left."""
    patterns = pattern_lines(lines)
    return catalog.entities.where(
        (F.col("org") == org) & name_matches(F.col("entity"), patterns)
    ).select("org", "entity", "primary_id")


def attribute_manifest(catalog: Catalog, org: str) -> DataFrame:
    """One ``(entity, attribute, 'y')`` row per retrievable attribute of the org."""
    return retrievable(catalog.attributes.where(F.col("org") == org)).select(
        "entity", "attribute", F.lit("y").alias("download")
    )


def mapping_rows(attributes: Sequence[dict]) -> list[dict]:
    """Replica columns of one entity from its catalog attribute rows (sorted by name).

    Each retrievable attribute gives a column of its own name; lookups add
    ``<a>_target`` (a literal when there is exactly one target), options add
    ``<a>_label``; ``auto_id`` comes last. Virtual attributes give nothing.
    """
    rows: list[dict] = []
    for a in sorted(attributes, key=lambda r: r["attribute"]):
        if not (a["valid_for_read"] and not a["is_logical"]):
            continue
        t = spark_type(a["type"], a["precision"])
        if t is None:
            continue
        rows.append(dict(column_name=a["attribute"], spark_type=t, source_attribute=a["attribute"], source="value", literal=None))
        if a["type"] in LOOKUP_TYPES:
            targets = a["targets"] or []
            one = len(targets) == 1
            rows.append(
                dict(
                    column_name=f"{a['attribute']}_target",
                    spark_type="string",
                    source_attribute=a["attribute"],
                    source="literal" if one else "target",
                    literal=targets[0] if one else None,
                )
            )
        if a["type"] in OPTION_TYPES:
            rows.append(
                dict(column_name=f"{a['attribute']}_label", spark_type="string", source_attribute=a["attribute"], source="display", literal=None)
            )
    rows.append(dict(column_name="auto_id", spark_type="bigint", source_attribute=None, source="identity", literal=None))
    for i, r in enumerate(rows):
        r["position"] = i
    return rows


def kept_by_schema_name(entities: DataFrame, includes: Sequence[str], excludes: Sequence[str]) -> DataFrame:
    """Entities whose SchemaName fully matches an include (all when none) and no exclude,
    case-sensitively."""
    keep = name_matches(F.col("schema_name"), list(includes), case_sensitive=True)
    if excludes:
        keep = keep & ~name_matches(F.col("schema_name"), list(excludes), case_sensitive=True)
    return entities.where(keep)


def relationship_edges(catalog: Catalog, org: str, includes: Sequence[str], excludes: Sequence[str]) -> DataFrame:
    """Diagram edges between kept entities; self-loops collapse to one ``*`` edge per entity."""
    kept = kept_by_schema_name(catalog.entities.where(F.col("org") == org), includes, excludes).select("entity")
    rels = catalog.relationships.where(
        (F.col("org") == org) & F.col("kind").isin("one_to_many", "many_to_one")
    ).join(kept, "entity", "left_semi")
    names = kept.select(F.col("entity").alias("_e"))
    rels = rels.join(names.withColumnRenamed("_e", "referencing_entity"), "referencing_entity", "left_semi")
    rels = rels.join(names.withColumnRenamed("_e", "referenced_entity"), "referenced_entity", "left_semi")
    edges = rels.select(
        "entity",
        "kind",
        F.col("referencing_entity").alias("start"),
        F.col("referenced_entity").alias("stop"),
        F.col("schema_name").alias("label"),
    )
    plain = edges.where(F.col("start") != F.col("stop"))
    loops = (
        edges.where(F.col("start") == F.col("stop"))
        .select(F.col("start").alias("e"))
        .distinct()
        .select(
            F.col("e").alias("entity"),
            F.lit(None).cast("string").alias("kind"),
            F.col("e").alias("start"),
            F.col("e").alias("stop"),
            F.lit("*").alias("label"),
        )
    )
    return plain.unionByName(loops)


def relationship_counts(catalog: Catalog, org: str) -> DataFrame:
    """Per catalog entity of ``org``: its relationship rows of each kind (zeros kept)."""
    ents = catalog.entities.where(F.col("org") == org).select("org", "entity")
    counts = (
        catalog.relationships.where(F.col("org") == org)
        .groupBy("org", "entity")
        .agg(
            *[
                F.count_if(F.col("kind") == k).alias(k)
                for k in ("one_to_many", "many_to_one", "many_to_many")
            ]
        )
    )
    return ents.join(counts, ["org", "entity"], "left").select(
        "org",
        "entity",
        *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in ("one_to_many", "many_to_one", "many_to_many")],
    )


def data_dictionary(catalog: Catalog, org: str, entities: Sequence[str] | None = None) -> DataFrame:
    """Listing per entity: section 0 its SchemaName; 1–3 its relationships by kind in
    document order; 4 its attributes by column number (ties by name)."""
    ents = catalog.entities.where(F.col("org") == org)
    if entities:
        ents = ents.where(F.col("entity").isin(list(entities)))
    names = ents.select("org", "entity")
    head = ents.select("org", "entity", F.lit(0).alias("section"), F.lit(0).alias("position"), F.col("schema_name").alias("item"))
    section = F.when(F.col("kind") == "one_to_many", 1).when(F.col("kind") == "many_to_one", 2).otherwise(3)
    rels = catalog.relationships.join(names, ["org", "entity"], "left_semi").select(
        "org", "entity", section.alias("section"), F.col("ordinal").alias("position"), F.col("schema_name").alias("item")
    )
    w = Window.partitionBy("org", "entity").orderBy("column_number", "attribute")
    attrs = catalog.attributes.join(names, ["org", "entity"], "left_semi").select(
        "org",
        "entity",
        F.lit(4).alias("section"),
        (F.row_number().over(w) - 1).alias("position"),
        F.col("attribute").alias("item"),
    )
    return head.unionByName(rels).unionByName(attrs).select(
        "org", "entity", F.col("section").cast("int"), F.col("position").cast("int"), "item"
    )


def catalog_summary(catalog: Catalog) -> DataFrame:
    """One row per catalog entity with its attribute, option and relationship counts."""
    key = ["org", "entity"]
    a = catalog.attributes.groupBy(*key).agg(F.count(F.lit(1)).alias("attributes"))
    o = catalog.options.groupBy(*key).agg(F.count(F.lit(1)).alias("options"))
    r = catalog.relationships.groupBy(*key).agg(F.count(F.lit(1)).alias("relationships"))
    return (
        catalog.entities.join(a, key, "left")
        .join(o, key, "left")
        .join(r, key, "left")
        .select(
            "org", "entity", "schema_name", "primary_id",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("attributes", "options", "relationships")],
        )
    )
