"""Jobs that copy a whole org: into typed replica tables, or as a change script for another org."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityflow.operators.seeds import seed_commands
from entityflow.operators.typed import RECORD_MAPS, REJECTS, rejects_of, typed_with_rejects
from entityflow.plans.catalog_jobs import load_catalog
from entityflow.plans.extract_jobs import QUARANTINE_COLUMNS, landed_pages
from entityflow.plans.sinks import append_new
from entityflow.session import cut_lineage, work_dir
from entityflow.sources import pages as P
from entityflow.sources.records import current_records
from entityflow.sources.tables import read_table


def _complete_entities(fetches: DataFrame) -> DataFrame:
    """Entities whose every shard has an ok page, none missing before its last, and a last one."""
    ok = fetches.where("status = 'ok'")
    shards = fetches.groupBy("entity", "shard").agg(F.max(F.col("status") == "ok").alias("whole"))
    gaps = P.audit_summaries(ok.select(*P.PAGE_KEY, "message_id", "fetched_at", "more", "cookie")).where("issue in ('missing', 'unfinished')")
    broken = gaps.select("entity", "shard", F.lit(False).alias("whole"))
    return shards.unionByName(broken).groupBy("entity").agg(F.min("whole").alias("complete"))


def replicate_org(
    spark: SparkSession, tables: str, org: str = "alderprod", target: str | None = None, in_flight: int = 4
) -> DataFrame:
    """Copy an org from its landed pages into one typed table per catalog entity.

    Pages are parsed once, for all entities; what they say about paging and errors and the records
    they hold are staged, and each entity's table reads its own part. A record is taken from its
    latest fetch. ``target`` gets ``tables/<entity>``, ``rejects/<entity>`` (values that did not convert)
    and ``quarantine`` (bad responses). Returned is what the next refresh needs to know, per entity:
    rows, records left out as they have no id, rejects, high-water mark, and whether the extract was complete.
    """
    catalog = load_catalog(spark, tables)
    out = target or work_dir(spark, f"replica-{org}")
    staged = work_dir(spark, "org-pages")
    P.decode_fetches(landed_pages(spark, tables, org)).write.parquet(f"{staged}/pages")
    fetches = spark.read.parquet(f"{staged}/pages")
    append_new(fetches.where("status <> 'ok'").select(*QUARANTINE_COLUMNS), f"{out}/quarantine", "message_id")
    decoded = P.explode_records(P.winning_fetches(fetches), catalog.entities, carry=["fetched_at"], records=F.col("records"))
    decoded.write.partitionBy("entity").parquet(f"{staged}/records")
    records = spark.read.schema(decoded.schema).parquet(f"{staged}/records")

    def replicate(entity: str) -> tuple:
        own = records.where((F.col("entity") == entity) & F.col("record_id").isNotNull())
        latest = own.groupBy("record_id").agg(
            F.max_by(F.struct("attrs", "formatted"), F.struct("fetched_at", "shard", "page_no", "position")).alias("r")
        )
        attributes = catalog.entity_attributes(org, entity)
        typed = typed_with_rejects(latest.select("record_id", "r.*"), attributes, RECORD_MAPS, keys=(), literal_targets=True)
        rows = cut_lineage(typed.withColumn("auto_id", F.monotonically_increasing_id() + 1))
        table = rows.drop("record_id", REJECTS) if "record_id" not in {a["attribute"] for a in attributes} else rows.drop(REJECTS)
        table.write.mode("overwrite").parquet(f"{out}/tables/{entity}")
        rejects_of(rows).write.mode("overwrite").parquet(f"{out}/rejects/{entity}")
        dates = [c for c, kind in table.dtypes if c in ("modifiedon", "createdon") and kind == "timestamp"]
        changed = F.coalesce(*sorted(dates, reverse=True)) if dates else F.lit(None).cast("timestamp")
        found = rows.agg(F.count("*"), F.coalesce(F.sum(F.size(REJECTS)), F.lit(0)), F.max(changed)).first()
        return (entity, *found)

    names = sorted(r["entity"] for r in catalog.entities.where(F.col("org") == org).select("entity").collect())
    with ThreadPoolExecutor(max_workers=in_flight) as pool:
        results = list(pool.map(replicate, names))
    written = spark.createDataFrame(results, "entity string, rows bigint, rejects bigint, high_water timestamp")
    unidentified = records.where("record_id is null").groupBy("entity").agg(F.count("*").alias("unidentified"))
    return written.join(unidentified, "entity", "left").join(_complete_entities(fetches), "entity", "left").select(
        "entity", "rows", F.coalesce("unidentified", F.lit(0)).cast("bigint").alias("unidentified"), "rejects", "high_water",
        F.coalesce("complete", F.lit(False)).alias("complete"),
    )


SEED_ENTITIES = ["account", "contact", "opportunity", "incident", "task"]


def seed_script(
    spark: SparkSession, tables: str, org: str = "cedarprod", entities: Sequence[str] = SEED_ENTITIES, target: str | None = None
) -> DataFrame:
    """A change script that recreates an org's current records, and their links to each other, in another org.

    The script is written as ``script_lines.parquet`` under ``target``, in the form that the script jobs read.
    """
    landed = read_table(spark, tables, "entity_records").where(F.col("entity").isin(list(entities)) & F.col("record_id").isNotNull())
    records = current_records(landed, org).dropDuplicates(["entity", "record_id"])
    attributes = load_catalog(spark, tables).attributes.where((F.col("org") == org) & F.col("entity").isin(list(entities)))
    staged = work_dir(spark, "seed-records")
    records.select("entity", "record_id", "attributes").write.parquet(staged)
    commands = seed_commands(spark.read.parquet(staged), attributes)
    lines = commands.select(F.lit(f"seed-{org}").alias("script_id"), "seq", F.current_timestamp().alias("submitted_at"), "command")
    lines.write.mode("overwrite").parquet(f"{target or work_dir(spark, 'seed-script')}/script_lines.parquet")
    return commands.select("action", "entity", "record_id", "seq", "attributes")
