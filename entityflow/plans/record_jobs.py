"""Jobs over decoded records landed earlier: scans, filters, projections, exports, profiles.

Every job starts from the current records of one org and entity (``scan_entity``),
narrowed at the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from entityflow.functions.casts import DECIMAL_TEXT, INTEGER_TEXT
from entityflow.functions.text import clean_text
from entityflow.functions.values import has_value, last_entry, last_wins
from entityflow.operators import records as R
from entityflow.operators.numbering import number_rows, skip_take
from entityflow.operators.typed import RECORD_ARRAYS, to_typed
from entityflow.plans.catalog_jobs import load_catalog
from entityflow.plans.sinks import in_order, ordered_part_names, read_csv_strings, write_lines
from entityflow.session import work_dir
from entityflow.sources.metadata import LOOKUP_TYPES, OPTION_TYPES, retrievable
from entityflow.sources.records import current_records
from entityflow.sources.tables import read_table

DISPLAY_TYPES = OPTION_TYPES + ("Money", "Boolean", "DateTime")


def order_by_id() -> list:
    """Record id order, records without an id last."""
    return [F.col("record_id").asc_nulls_last()]


def scan(spark: SparkSession, tables: str, org: str, entity: str | None) -> DataFrame:
    return current_records(read_table(spark, tables, "entity_records"), org, entity)


def scan_entity(spark: SparkSession, tables: str, org: str = "cedarprod", entity: str = "contact") -> DataFrame:
    """Current records of one entity: repeats once, latest extraction per id."""
    return scan(spark, tables, org, entity).select("record_id", "attributes", "formatted", "extracted_at")


def retrievable_attributes(spark: SparkSession, tables: str, org: str, entity: str) -> list[dict]:
    attrs = load_catalog(spark, tables).entity_attributes(org, entity)
    return [a for a in attrs if a["valid_for_read"] and not a["is_logical"]]


# ------------------------------------------------------------------ text and order


def clean_values(spark: SparkSession, tables: str, org: str = "cedarprod", entity: str = "task") -> DataFrame:
    """Every typed text of every current record, cleaned for CSV export."""
    recs = scan(spark, tables, org, entity)
    e = F.col("e")
    return (
        recs.select("record_id", F.explode("attributes").alias("e"))
        .where(e.getField("kind") == "typed")
        .select("record_id", e.getField("key").alias("key"), clean_text(e.getField("text")).alias("cleaned"))
    )


def number_records(
    spark: SparkSession, tables: str, org: str = "cedarprod", entity: str = "task", start: int = 0
) -> DataFrame:
    """Current records numbered from ``start`` without gaps in record_id order (nulls last)."""
    recs = scan(spark, tables, org, entity).select("record_id")
    return number_rows(recs, order_by_id(), start).select("record_id", "idx")


def drop_rows(spark: SparkSession, tables: str, org: str = "cedarprod", entity: str = "task", n: int = 100) -> DataFrame:
    """Records after the first ``n`` in record_id order."""
    recs = scan(spark, tables, org, entity).select("record_id")
    return skip_take(recs, order_by_id(), drop=n).select("record_id", "idx")


def take_rows(
    spark: SparkSession, tables: str, org: str = "cedarprod", entity: str = "task", drop: int = 100, take: int = 250
) -> DataFrame:
    """``take`` records after skipping ``drop``, in record_id order, skip applied once."""
    recs = scan(spark, tables, org, entity).select("record_id")
    return skip_take(recs, order_by_id(), drop=drop, take=take).select("record_id", "idx")


def render_line(attributes: Sequence[dict], separator: str, filler: str) -> Column:
    """One delimited line of cleaned value texts in attribute name order; the filler
    stands for an absent key, an unset value gives ''."""
    parts = []
    for a in sorted(attributes, key=lambda r: r["attribute"]):
        e = last_entry(F.col("attributes"), a["attribute"])
        parts.append(
            F.when(e.isNull(), F.lit(filler))
            .when(e.getField("kind") == "unset", F.lit(""))
            .otherwise(F.coalesce(clean_text(e.getField("text")), F.lit("")))
        )
    return F.concat_ws(separator, *parts) if parts else F.lit("")


def render_rows(
    spark: SparkSession, tables: str, org: str = "cedarprod", entity: str = "incident",
    separator: str = "|", filler: str = "\\N",
) -> DataFrame:
    """Each current record as one delimited line of values."""
    attrs = retrievable_attributes(spark, tables, org, entity)
    return scan(spark, tables, org, entity).select("record_id", render_line(attrs, separator, filler).alias("line"))


def flattened_text_columns(attributes: Sequence[dict]) -> list[tuple[str, Column]]:
    """``expand_values`` columns plus ``_fV`` display columns (null as ''), sorted by name;
    a display column wins a name clash."""
    named = dict(zip(_expanded_names(attributes), R.expanded_columns(attributes, LOOKUP_TYPES)))
    for a in attributes:
        if a["type"] in DISPLAY_TYPES:
            named[a["attribute"] + "_fV"] = F.coalesce(R.display_of(a["attribute"]), F.lit(""))
    return sorted(named.items())


def _expanded_names(attributes: Sequence[dict]) -> list[str]:
    names = []
    for a in attributes:
        names.append(a["attribute"])
        if a["type"] in LOOKUP_TYPES:
            names.append(a["attribute"] + "_target")
    return names


def export_csv(
    spark: SparkSession, tables: str, org: str = "cedarprod", entity: str = "contact", target: str | None = None
) -> DataFrame:
    """Write one entity's flattened, cleaned records as a CSV file; return it read back."""
    cols = flattened_text_columns(retrievable_attributes(spark, tables, org, entity))
    line = F.concat_ws(",", *[clean_text(c) for _, c in cols])
    out = target or work_dir(spark, "csv")
    path = f"{out}/{entity}.csv"
    lines = in_order(scan(spark, tables, org, entity), [F.col("record_id")], line)
    write_lines(lines, path, header=",".join(n for n, _ in cols))
    return read_csv_strings(spark, path)


def export_parts_csv(
    spark: SparkSession, tables: str, org: str = "cedarprod", entity: str = "contact", target: str | None = None
) -> DataFrame:
    """Write one entity's CSV as a folder of ordered part files behind a header part.

    The same lines as :func:`export_csv`, but no single writer joins them: part files
    in name order, header first, concatenate to the CSV file. This is the form for
    exports too large for one output stream. Returns ``(entity, folder, parts, rows)``.
    """
    cols = flattened_text_columns(retrievable_attributes(spark, tables, org, entity))
    line = F.concat_ws(",", *[clean_text(c) for _, c in cols])
    out = target or work_dir(spark, "csv-parts")
    folder = f"{out}/{entity}.csv.d"
    written = Observation()
    lines = in_order(scan(spark, tables, org, entity), [F.col("record_id")], line).observe(written, F.count(F.lit(1)).alias("rows"))
    write_lines(lines, folder, header=",".join(n for n, _ in cols), single_file=False)
    parts = len(ordered_part_names(spark, folder))
    return spark.createDataFrame(
        [(entity, folder, parts, int(written.get["rows"]))], "entity string, folder string, parts int, rows bigint"
    )


# ------------------------------------------------------------------ filters

FILTER_AS_OF = datetime(2026, 5, 20, 12, 0, tzinfo=timezone.utc)
FILTER_ALL_AS_OF = datetime(2026, 6, 30, 0, 0, tzinfo=timezone.utc)


def filter_equal(
    spark: SparkSession, tables: str, org: str = "cedarprod", entity: str = "incident",
    attribute: str = "prioritycode", value: str = "1",
) -> DataFrame:
    """Records whose attribute text equals ``value``."""
    return scan(spark, tables, org, entity).where(R.equal_condition(attribute, value)).select("record_id")


def filter_in(
    spark: SparkSession, tables: str, org: str = "cedarprod", entity: str = "incident",
    attribute: str = "caseorigincode", values: Sequence[str] = ("1", "3", "7"),
) -> DataFrame:
    """Records whose attribute text is one of ``values`` (an empty list keeps none)."""
    recs = scan(spark, tables, org, entity).where(R.in_condition(attribute, list(values)))
    return recs.select("record_id", R.text_of(attribute).alias("value"))


def filter_not_null(
    spark: SparkSession, tables: str, org: str = "cedarprod", entity: str = "incident", attribute: str = "customerid"
) -> DataFrame:
    """Records in which the attribute has a value."""
    recs = scan(spark, tables, org, entity).where(R.not_null_condition(attribute))
    return recs.select("record_id", R.text_of(attribute).alias("value"))


def filter_last_x_days(
    spark: SparkSession, tables: str, org: str = "cedarprod", entity: str = "contact",
    attribute: str = "modifiedon", days: int = 30, as_of: datetime = FILTER_AS_OF,
) -> DataFrame:
    """Records whose instant lies within the last ``days`` days before ``as_of``."""
    from entityflow.functions.casts import to_instant

    recs = scan(spark, tables, org, entity).where(R.last_days_condition(attribute, days, as_of))
    return recs.select("record_id", to_instant(R.text_of(attribute)).alias("at"))


def filter_like(
    spark: SparkSession, tables: str, org: str = "cedarprod", entity: str = "contact",
    attribute: str = "fullname", pattern: str = "%ren%", case_sensitive: bool = True,
) -> DataFrame:
    """Records whose whole text matches an SQL LIKE pattern."""
    recs = scan(spark, tables, org, entity).where(R.like_condition(attribute, pattern, case_sensitive))
    return recs.select("record_id", R.text_of(attribute).alias("value"))


def filter_all(
    spark: SparkSession, tables: str, org: str = "cedarprod", entity: str = "incident",
    conditions: Sequence[Column] | None = None,
) -> DataFrame:
    """Records meeting every condition of a list (all records for an empty list)."""
    if conditions is None:
        conditions = [
            R.equal_condition("statecode", "0"),
            R.not_null_condition("customerid"),
            R.in_condition("prioritycode", ["1", "2"]),
            R.last_days_condition("createdon", 365, FILTER_ALL_AS_OF),
        ]
    return R.filter_all(scan(spark, tables, org, entity), conditions).select("record_id")


# ------------------------------------------------------------------ projections

SELECT_NAMES = ["fullname", "emailaddress1", "parentcustomerid", "gendercode", "nosuchattribute"]


def select_columns(
    spark: SparkSession, tables: str, org: str = "cedarprod", entity: str = "contact", names: Sequence[str] = SELECT_NAMES
) -> DataFrame:
    """Records projected onto a named list of attributes."""
    return R.select_columns(scan(spark, tables, org, entity), list(names))


def select_retrievable(spark: SparkSession, tables: str, org: str = "cedarprod", entity: str = "account") -> DataFrame:
    """Records projected onto the entity's readable, non-logical attributes."""
    names = [a["attribute"] for a in retrievable_attributes(spark, tables, org, entity)]
    return R.select_retrievable(scan(spark, tables, org, entity), names)


def fill_missing(spark: SparkSession, tables: str, org: str = "cedarprod", entity: str = "contact") -> DataFrame:
    """Records with explicit unset values for every missing retrievable attribute."""
    names = [a["attribute"] for a in retrievable_attributes(spark, tables, org, entity)]
    return R.fill_missing(scan(spark, tables, org, entity), names)


def expand_values(spark: SparkSession, tables: str, org: str = "cedarprod", entity: str = "contact") -> DataFrame:
    """One text column per retrievable attribute, lookups split into id and target."""
    attrs = retrievable_attributes(spark, tables, org, entity)
    return scan(spark, tables, org, entity).select(*R.expanded_columns(attrs, LOOKUP_TYPES))


def formatted_values(
    spark: SparkSession, tables: str, org: str = "cedarprod", entity: str = "contact", suffix: str = "_fV"
) -> DataFrame:
    """The primary id and the display texts of option, money, boolean and date values."""
    catalog = load_catalog(spark, tables)
    pk = catalog.primary_id(org, entity)
    attrs = retrievable_attributes(spark, tables, org, entity)
    recs = scan(spark, tables, org, entity)
    return recs.select(
        last_entry(F.col("attributes"), pk).getField("text").alias(pk),
        *R.formatted_columns(attrs, DISPLAY_TYPES, suffix),
    )


def to_attribute_map(
    spark: SparkSession, tables: str, org: str = "cedarprod", entity: str = "incident",
    include_formatted: bool = True, suffix: str = "_formatted",
) -> DataFrame:
    """Each record as one text map of raw values and suffixed display texts."""
    return R.to_attribute_map(scan(spark, tables, org, entity), include_formatted, suffix)


# ------------------------------------------------------------------ typed tables


def cast_attributes(
    spark: SparkSession, tables: str, org: str = "cedarprod", entity: str = "contact", rejects: str | None = None
) -> DataFrame:
    """An entity's values converted to its typed columns; failures go to a reject table."""
    attrs = load_catalog(spark, tables).entity_attributes(org, entity)
    typed, rej = to_typed(scan(spark, tables, org, entity), attrs, RECORD_ARRAYS)
    rej.write.mode("overwrite").parquet(rejects or work_dir(spark, "rejects"))
    return typed.drop("record_id")


def apply_mapping(spark: SparkSession, tables: str, org: str = "cedarprod", entity: str = "account") -> DataFrame:
    """Typed replica rows from the entity's mapping: values, literal and reference
    targets, option labels."""
    attrs = load_catalog(spark, tables).entity_attributes(org, entity)
    typed, _ = to_typed(scan(spark, tables, org, entity), attrs, RECORD_ARRAYS, literal_targets=True)
    return typed.drop("record_id")


# ------------------------------------------------------------------ profiles and lookups


def check_constraints(spark: SparkSession, tables: str, org: str = "cedarprod") -> DataFrame:
    """Values that break their attribute's declared length or numeric range."""
    catalog = load_catalog(spark, tables)
    limits = catalog.attributes.where(F.col("org") == org).select(
        "entity", F.col("attribute").alias("key"), "type", "max_length", "min_length", "min_value", "max_value"
    )
    recs = scan(spark, tables, org, None)
    entries = recs.select("entity", "record_id", F.explode("attributes").alias("e")).where(
        F.col("e.kind") != "unset"
    ).select("entity", "record_id", F.col("e.key").alias("key"), F.col("e.text").alias("value"))
    j = entries.join(limits, ["entity", "key"])
    n = F.length("value")
    numeric = F.col("type").isin("Integer", "BigInt", "Double", "Decimal", "Money")
    num = F.when(F.col("value").rlike(DECIMAL_TEXT), F.col("value").try_cast("double"))
    rules = F.array(
        F.when(F.col("max_length").isNotNull() & (n > F.col("max_length")), F.lit("max_length")),
        F.when((F.col("min_length") > 0) & (n < F.col("min_length")), F.lit("min_length")),
        F.when(numeric & F.col("min_value").isNotNull() & (num < F.col("min_value")), F.lit("min_value")),
        F.when(numeric & F.col("max_value").isNotNull() & (num > F.col("max_value")), F.lit("max_value")),
    )
    return j.select(
        "entity", "record_id", F.col("key").alias("attribute"), F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"), "value"
    )


def check_references(spark: SparkSession, tables: str, org: str = "cedarprod", target: str | None = None) -> DataFrame:
    """Lookups that point to records missing from the org's extract.

    The dangling references are written to ``target`` (entity, record_id, attribute, target,
    id); returned is one row per (entity, attribute, target) with references: their number,
    how many dangle, and how many different ids are missing.
    """
    records = scan(spark, tables, org, None)
    entries = records.select("entity", "record_id", F.explode(last_wins(F.col("attributes"))).alias("e"))
    references = entries.where("e.kind = 'reference'").select(
        "entity", "record_id", F.col("e.key").alias("attribute"), F.col("e.target").alias("target"), F.col("e.text").alias("id")
    )
    # The current records' ids are those of all landed rows, so the records need not be read for them.
    landed = read_table(spark, tables, "entity_records").where((F.col("org") == org) & F.col("record_id").isNotNull())
    known = landed.select(F.col("entity").alias("target"), F.col("record_id").alias("id")).distinct()
    out = target or work_dir(spark, "dangling-references")
    references.join(known, ["target", "id"], "left_anti").select(*references.columns).write.mode("overwrite").parquet(out)
    key = ["entity", "attribute", "target"]
    all_of = references.groupBy(*key).agg(F.count("*").alias("references"), F.lit(0).cast("long").alias("dangling"), F.lit(0).cast("long").alias("missing"))
    lost = spark.read.parquet(out).groupBy(*key).agg(
        F.lit(0).cast("long").alias("references"), F.count("*").alias("dangling"), F.count_distinct("id").alias("missing")
    )
    return all_of.union(lost).groupBy(*key).agg(*(F.sum(c).alias(c) for c in ("references", "dangling", "missing")))


def retrieve_by_reference(spark: SparkSession, tables: str, org: str = "cedarprod", entity: str = "contact") -> DataFrame:
    """Each record with its owning user's full name, following the owner reference."""
    recs = scan(spark, tables, org, entity)
    owner = last_entry(F.col("attributes"), "ownerid")
    refs = recs.select(
        "record_id",
        F.when(
            (owner.getField("kind") == "reference") & (owner.getField("target") == "systemuser"), owner.getField("text")
        ).alias("owner_id"),
    )

    def part(name):
        e = last_entry(F.col("attributes"), name)
        t = F.when(has_value(e), e.getField("text"))
        return F.when(t != "", t)

    users = scan(spark, tables, org, "systemuser").where(F.col("record_id").isNotNull()).select(
        F.col("record_id").alias("owner_id"), F.concat_ws(" ", part("firstname"), part("lastname")).alias("_name")
    )
    # owner names per user id; a user id may keep several current rows
    names = users.groupBy("owner_id").agg(F.min(F.when(F.col("_name") != "", F.col("_name"))).alias("owner_name"))
    # users are bounded (owners do not grow with the data); a hot owner stays map-side
    return refs.join(names, "owner_id", "left").select("record_id", "owner_id", "owner_name")


def code_to_label(spark: SparkSession, tables: str, org: str = "cedarprod", entity: str = "incident") -> DataFrame:
    """The label of every option code held by an entity's records."""
    catalog = load_catalog(spark, tables)
    option_attrs = [
        a["attribute"] for a in catalog.entity_attributes(org, entity) if a["type"] in OPTION_TYPES
    ]
    recs = scan(spark, tables, org, entity)
    m = R.attribute_map()
    entries = recs.select("record_id", F.explode(m).alias("attribute", "v")).where(
        (F.col("v.kind") == "option") & F.col("attribute").isin(option_attrs or [""])
    )
    coded = entries.select(
        "record_id",
        "attribute",
        F.when(F.col("v.text").rlike(INTEGER_TEXT), F.col("v.text").try_cast("int")).alias("code"),
    )
    first = (
        catalog.options.where((F.col("org") == org) & (F.col("entity") == entity))
        .groupBy("attribute", "code")
        .agg(F.min_by("label", "position").alias("label"))
    )
    return coded.join(first, ["attribute", "code"], "left").select("record_id", "attribute", "code", "label")


def attribute_fill_profile(spark: SparkSession, tables: str, org: str = "cedarprod") -> DataFrame:
    """Per entity and retrievable attribute: records, records with a value, and their ratio."""
    catalog = load_catalog(spark, tables)
    attrs = retrievable(catalog.attributes.where(F.col("org") == org)).select("entity", "attribute")
    recs = scan(spark, tables, org, None)
    totals = recs.groupBy("entity").agg(F.count(F.lit(1)).alias("records"))
    valued = F.array_distinct(
        F.transform(F.filter("attributes", lambda e: e.getField("kind") != "unset"), lambda e: e.getField("key"))
    )
    filled = (
        recs.select("entity", F.explode(valued).alias("attribute"))
        .groupBy("entity", "attribute")
        .agg(F.count(F.lit(1)).alias("filled"))
    )
    return (
        attrs.join(totals, "entity", "left")
        .join(filled, ["entity", "attribute"], "left")
        .select(
            "entity",
            "attribute",
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            F.coalesce("filled", F.lit(0)).cast("bigint").alias("filled"),
        )
        .withColumn("ratio", F.when(F.col("records") > 0, F.col("filled") / F.col("records")))
    )


# ------------------------------------------------------------------ user hooks


def default_record_processor(indexed: DataFrame) -> DataFrame:
    """Keep records that carry an e-mail address and add a lower-cased copy of it."""
    email = R.text_of("emailaddress1")
    return indexed.where(email.isNotNull() & (email != "")).withColumn("email_normalized", F.lower(F.trim(email)))


def record_processor(
    spark: SparkSession, tables: str, org: str = "cedarprod", entity: str = "contact",
    drop: int = 0, take: int | None = None, processor: Callable[[DataFrame], DataFrame] = default_record_processor,
) -> DataFrame:
    """Apply a user transform to indexed records after drop and take, before rendering.

    The transform receives ``(record_id, idx, attributes, formatted, ...)`` and may
    change, remove or add rows; the result is rendered as CSV lines.
    """
    recs = scan(spark, tables, org, entity)
    indexed = skip_take(recs, order_by_id(), drop=drop, take=take)
    processed = indexed.transform(processor)
    attrs = retrievable_attributes(spark, tables, org, entity)
    return processed.select("record_id", "idx", render_line(attrs, ",", "").alias("line"), *[
        c for c in processed.columns if c not in ("record_id", "idx", "attributes", "formatted", "extracted_at", "org", "entity")
    ])


def default_output_processor() -> Column:
    """Render a record as compact JSON of its id and attribute texts."""
    texts = F.map_from_entries(
        F.transform(F.col("attributes"), lambda e: F.struct(e.getField("key"), e.getField("text")))
    )
    return F.to_json(F.struct(F.col("record_id").alias("id"), texts.alias("values")))


def output_processor(
    spark: SparkSession, tables: str, org: str = "cedarprod", entity: str = "contact",
    renderer: Callable[[], Column] = default_output_processor, target: str | None = None,
) -> DataFrame:
    """Render each record with a user-supplied renderer and write the lines as text."""
    recs = scan(spark, tables, org, entity)

    recs = recs.withColumn("attributes", last_wins(F.col("attributes")))
    lines = recs.select("record_id", renderer().alias("line"))
    out = target or work_dir(spark, "rendered")
    lines.select(F.col("line").alias("value")).write.mode("overwrite").text(out)
    return lines
