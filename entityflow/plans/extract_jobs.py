"""Extract jobs over landed response pages: routing, decoding, counting, keys and exports.

Page tables are filtered by org and entity before any XML is parsed, so a job about
one entity parses only that entity's pages.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from entityflow.functions.text import clean_text
from entityflow.functions.values import has_value
from entityflow.operators import catalog as catalog_ops
from entityflow.operators.numbering import number_rows
from entityflow.operators.typed import RECORD_MAPS, REJECTS, rejects_of, typed_with_rejects
from entityflow.plans.catalog_jobs import load_catalog
from entityflow.plans.sinks import append_new, in_order, write_lines
from entityflow.session import work_dir
from entityflow.sources import pages as P
from entityflow.sources.keys import read_keys as read_key_lines
from entityflow.sources.metadata import LOOKUP_TYPES, OPTION_TYPES, Catalog
from entityflow.sources.tables import read_table

log = logging.getLogger(__name__)

#: Attribute types whose display text is exported beside the value.
DISPLAY_TYPES = OPTION_TYPES + ("Money", "Boolean", "DateTime")


def landed_pages(spark: SparkSession, tables: str, org: str | None = None, entities: Sequence[str] | None = None) -> DataFrame:
    """Response pages, narrowed to one org and some entities at the scan."""
    pages = read_table(spark, tables, "response_pages")
    if org is not None:
        pages = pages.where(F.col("org") == org)
    if entities is not None:
        pages = pages.where(F.col("entity").isin(list(entities)))
    return pages


def route_faults(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Classify every landed page; non-ok rows are written to a quarantine table."""
    routed = P.route_faults(landed_pages(spark, tables))
    target = quarantine or work_dir(spark, "quarantine")
    append_new(routed.where(F.col("status") != "ok"), target, "message_id")
    return routed


def decode_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every winning ok page decoded into one row per record."""
    catalog = load_catalog(spark, tables)
    return P.decode_pages(landed_pages(spark, tables), catalog.entities)


def audit_page_chain(spark: SparkSession, tables: str) -> DataFrame:
    """Gaps, repeats, missing cookies and unfinished tails per extraction shard."""
    return P.audit_page_chain(landed_pages(spark, tables))


def decode_results(spark: SparkSession, tables: str) -> DataFrame:
    """Write responses decoded into result pairs."""
    return P.decode_results(read_table(spark, tables, "execute_responses"))


def settle_writes(spark: SparkSession, tables: str) -> DataFrame:
    """Write requests settled after their retries: carried out, or the fault to act on."""
    return P.settle_writes(read_table(spark, tables, "execute_responses"))


def entity_records(spark: SparkSession, tables: str, org: str, entity: str, catalog: Catalog | None = None) -> DataFrame:
    """Decoded records of one org and entity, from all shards."""
    catalog = catalog or load_catalog(spark, tables)
    return P.decode_pages(landed_pages(spark, tables, org, [entity]), catalog.entities)


def union_shards(spark: SparkSession, tables: str, org: str = "alderprod", entity: str = "contact") -> DataFrame:
    """All shards of one entity combined, duplicates and differing attribute sets kept."""
    recs = entity_records(spark, tables, org, entity)
    return recs.select("shard", "page_no", "position", "record_id", F.size("attrs").cast("int").alias("attributes"))


COUNT_PATTERNS = ["account", "CONTACT", "new_.*", "team", "task"]


def count_entities(
    spark: SparkSession, tables: str, org: str = "alderprod", patterns: Sequence[str] = COUNT_PATTERNS
) -> DataFrame:
    """Records per selected entity (zeros kept), ordered by entity; server totals ignored."""
    catalog = load_catalog(spark, tables)
    chosen = catalog_ops.select_entities(catalog, org, patterns).select("entity")
    names = [r["entity"] for r in chosen.collect()]
    counts = P.count_records(landed_pages(spark, tables, org, names)).select("entity", "count")
    return (
        chosen.join(counts, "entity", "left")
        .select("entity", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
        .orderBy("entity")
    )


def write_entity_keys(
    spark: SparkSession, tables: str, org: str = "alderprod", entity: str = "account", target: str | None = None
) -> DataFrame:
    """Write every extracted primary id of an entity to ``<entity>.keys``, one per line."""
    ids = entity_records(spark, tables, org, entity).where(F.col("record_id").isNotNull()).select("record_id")
    out = target or work_dir(spark, "keys")
    write_lines(ids.select(F.col("record_id").alias("value")), f"{out}/{entity}.keys")
    return ids


def read_keys(spark: SparkSession, tables: str, org: str = "alderprod", entity: str = "account") -> DataFrame:
    """Kept lines of an entity's key files, exactly as written."""
    return read_key_lines(read_table(spark, tables, "key_lines"), org, entity)


def batch_keys(
    spark: SparkSession, tables: str, org: str = "alderprod", entity: str = "account", size: int = 5000
) -> DataFrame:
    """Keys cut into ordered work units of at most ``size`` keys."""
    keys = read_keys(spark, tables, org, entity)
    numbered = number_rows(keys, [F.col("file_name"), F.col("line_no")])
    batched = numbered.withColumn("batch", F.floor(F.col("idx") / size).cast("bigint"))
    # each group holds at most `size` keys
    return batched.groupBy("batch").agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.transform(F.sort_array(F.collect_list(F.struct("idx", "key"))), lambda s: s.getField("key")).alias("keys"),
    )


def keyed_records(spark: SparkSession, tables: str, org: str, entity: str) -> DataFrame:
    """Decoded records whose record_id equals a kept key exactly; each record once."""
    recs = entity_records(spark, tables, org, entity)
    keys = read_keys(spark, tables, org, entity).select(F.col("key").alias("record_id"))
    return recs.join(keys, "record_id", "left_semi")


def fetch_by_keys(spark: SparkSession, tables: str, org: str = "alderprod", entity: str = "account") -> DataFrame:
    """Records of an entity named in its key files."""
    return keyed_records(spark, tables, org, entity).select("shard", "page_no", "position", "record_id")


def unmatched_keys(spark: SparkSession, tables: str, org: str = "alderprod", entity: str = "account") -> DataFrame:
    """Key lines naming no extracted record of their entity."""
    ids = entity_records(spark, tables, org, entity).where(F.col("record_id").isNotNull()).select(
        F.col("record_id").alias("key")
    )
    return read_keys(spark, tables, org, entity).join(ids, "key", "left_anti").select("file_name", "line_no", "key")


# ------------------------------------------------------------------ CSV export


def csv_columns(attributes: Sequence[dict]) -> list[tuple[str, Column]]:
    """(name, text column) pairs of the export, sorted by name.

    Each retrievable attribute as text ('' when unset or absent); lookups add
    ``<a>_target``; option, money, boolean and date attributes add ``<a>_fV`` (the
    display text, '' when none). A display column wins a name clash.
    """
    cols: dict[str, Column] = {}
    for a in attributes:
        if not (a["valid_for_read"] and not a["is_logical"]):
            continue
        name = a["attribute"]
        e = RECORD_MAPS.value(name)
        cols.setdefault(name, F.when(has_value(e), F.coalesce(e.getField("text"), F.lit(""))).otherwise(F.lit("")))
        if a["type"] in LOOKUP_TYPES:
            cols.setdefault(
                f"{name}_target",
                F.when(has_value(e) & (e.getField("kind") == "reference"), F.coalesce(e.getField("target"), F.lit(""))).otherwise(F.lit("")),
            )
    for a in attributes:
        if a["valid_for_read"] and not a["is_logical"] and a["type"] in DISPLAY_TYPES:
            cols[f"{a['attribute']}_fV"] = F.coalesce(RECORD_MAPS.display(a["attribute"]), F.lit(""))
    return sorted(cols.items())


def export_records(records: DataFrame, attributes: Sequence[dict], target: str, single_file: bool = True) -> int:
    """Write materialised decoded records as one cleaned CSV ordered by record_id.

    ``records`` should read a staged table, so counting it and sorting it do not
    decode pages again. Returns the rows written.
    """
    cols = csv_columns(attributes)
    header = ",".join(n for n, _ in cols)
    line = F.concat_ws(",", *[clean_text(c) for _, c in cols]) if cols else F.lit("")
    # counted as the lines are written; the observation sits above the sort, so the
    # range-partitioning sample job does not feed it
    written = Observation()
    lines = in_order(records, [F.col("record_id")], line).observe(written, F.count(F.lit(1)).alias("rows"))
    write_lines(lines, target, header=header, single_file=single_file)
    return int(written.get["rows"])


EXPORT_PATTERNS = ["account", "contact", "new_.*"]

#: Columns of a quarantined page: where it belongs, the fetch, and why it was set aside.
QUARANTINE_COLUMNS = [
    "org", "entity", "shard", "page_no", "http_status", "fetched_at", "message_id", "status", "error_code", "message",
]


def export_entities_csv(
    spark: SparkSession,
    tables: str,
    org: str = "alderprod",
    patterns: Sequence[str] = EXPORT_PATTERNS,
    target: str | None = None,
    in_flight: int = 2,
    single_file: bool = True,
) -> DataFrame:
    """Export each selected entity of an org to ``<entity>.csv`` (a folder of ordered parts without ``single_file``).

    Each page is parsed once: one pass stages the decoded records and the quarantined
    pages together, partitioned by status and entity. Each entity's export then reads
    only its own ok partition, and the quarantine table is copied from the non-ok
    partitions. ``in_flight`` entity exports (1 to 16) are submitted at once from
    driver threads, so one export's single-file join overlaps the next one's write.
    A failing entity is reported and the others continue.
    """
    if not 1 <= in_flight <= 16:
        raise ValueError(f"in_flight must be between 1 and 16, not {in_flight}")
    catalog = load_catalog(spark, tables)
    names = [r["entity"] for r in catalog_ops.select_entities(catalog, org, patterns).collect()]
    out = target or work_dir(spark, "export")
    staged_all = P.decode_with_quarantine(landed_pages(spark, tables, org, names), catalog.entities)
    staged_all.write.mode("overwrite").partitionBy("status", "entity").parquet(f"{out}/_staged")
    staged = spark.read.schema(staged_all.schema).parquet(f"{out}/_staged")
    append_new(staged.where(F.col("status") != "ok").select(*QUARANTINE_COLUMNS), f"{out}/_quarantine", "message_id")
    ok = staged.where(F.col("status") == "ok")

    def export_one(name: str) -> tuple[str, int | None, str | None]:
        try:
            attrs = catalog.entity_attributes(org, name)
            return name, export_records(ok.where(F.col("entity") == name), attrs, f"{out}/{name}.csv", single_file), None
        except Exception as exc:  # one entity's failure must not stop the others
            log.warning("export of %s failed: %s", name, exc)
            return name, None, str(exc)

    with ThreadPoolExecutor(max_workers=in_flight) as pool:
        results = list(pool.map(export_one, sorted(names)))
    return spark.createDataFrame(results, "entity string, rows bigint, error string")


def export_by_key_file(
    spark: SparkSession, tables: str, org: str = "alderprod", entity: str = "account", target: str | None = None
) -> DataFrame:
    """Export only the records named in the entity's key files (the keyed fast path)."""
    catalog = load_catalog(spark, tables)
    keys = read_keys(spark, tables, org, entity)
    stats = keys.agg(F.count(F.lit(1)).alias("keys"), F.count_distinct("key").alias("distinct_keys")).first()
    out = target or work_dir(spark, "export-keyed")
    keyed_records(spark, tables, org, entity).write.mode("overwrite").parquet(f"{out}/_staged")
    recs = spark.read.parquet(f"{out}/_staged")
    rows = export_records(recs, catalog.entity_attributes(org, entity), f"{out}/{entity}.csv")
    return spark.createDataFrame(
        [(entity, int(stats["keys"]), int(stats["distinct_keys"]), rows)],
        "entity string, keys bigint, distinct_keys bigint, rows bigint",
    )


def observe_progress(
    spark: SparkSession, tables: str, org: str = "alderprod", entity: str = "task", every: int = 1000,
    target: str | None = None,
) -> DataFrame:
    """Write an entity's decoded records unchanged, observing the row count as they pass.

    Returns one report per multiple of ``every`` reached and a final report.
    """
    recs = entity_records(spark, tables, org, entity)
    obs = Observation()
    recs.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
        target or work_dir(spark, "observed")
    )
    total = int(obs.get["rows"])
    steps = spark.range(1, total // every + 1).select(
        (F.col("id") * every).cast("bigint").alias("rows_seen"), F.lit(False).alias("final")
    )
    final = spark.createDataFrame([(total, True)], "rows_seen bigint, final boolean")
    return steps.unionByName(final)


def classify_values(spark: SparkSession, tables: str) -> DataFrame:
    """How decoded values classify, per (org, entity, attribute, kind, type)."""
    recs = decode_pages(spark, tables)
    entries = recs.select("org", "entity", F.explode("attrs").alias("attribute", "v"))
    return entries.groupBy("org", "entity", "attribute", F.col("v.kind").alias("kind"), F.col("v.type").alias("type")).agg(
        F.count(F.lit(1)).alias("n")
    )


def flatten_pages_to_table(
    spark: SparkSession, tables: str, org: str = "alderprod", entity: str = "contact", rejects: str | None = None
) -> DataFrame:
    """One entity's landed pages as a typed wide table; conversion rejects are written.

    The pages are decoded and converted once: the typed rows, each carrying its
    rejects, are staged, and both the table and the reject rows read the staged copy.
    """
    catalog = load_catalog(spark, tables)
    recs = entity_records(spark, tables, org, entity, catalog)
    keys = ["shard", "page_no", "position"]
    both = typed_with_rejects(recs, catalog.entity_attributes(org, entity), RECORD_MAPS, keys=keys)
    staging = work_dir(spark, f"flat-{entity}")
    both.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    rejects_of(staged).write.mode("overwrite").parquet(rejects or work_dir(spark, "rejects"))
    return staged.drop("record_id", REJECTS)
