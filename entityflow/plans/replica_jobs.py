"""Replica jobs: first load from current records, refresh from change files, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityflow.operators import replica as ops
from entityflow.operators.numbering import number_rows
from entityflow.operators.typed import RECORD_ARRAYS, REJECTS, rejects_of, source_columns, typed_with_rejects
from entityflow.plans.catalog_jobs import load_catalog
from entityflow.session import work_dir
from entityflow.sources.keys import read_keys
from entityflow.sources.records import current_records
from entityflow.sources.tables import read_table


def load_replica(
    spark: SparkSession, tables: str, org: str = "cedarprod", entity: str = "contact", start: int = 1,
    target: str | None = None,
) -> DataFrame:
    """First typed replica of an entity: one row per distinct record id, columns in name
    order, then ``auto_id`` from ``start`` in record id order. Writes the table
    (overwriting) and the conversion rejects beside it."""
    attrs = load_catalog(spark, tables).entity_attributes(org, entity)
    recs = current_records(read_table(spark, tables, "entity_records"), org, entity)
    one_each = recs.where(F.col("record_id").isNotNull()).dropDuplicates(["record_id"])
    # the numbering materialises its input once; the table and the rejects both read it
    both = typed_with_rejects(one_each, attrs, RECORD_ARRAYS)
    numbered = number_rows(both, [F.col("record_id")], start=start, name="auto_id")
    replica = numbered.drop("record_id", REJECTS)
    out = target or work_dir(spark, f"replica-{entity}")
    replica.write.mode("overwrite").parquet(f"{out}/table")
    rejects_of(numbered).write.mode("overwrite").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/table")


REPLICA_ORG = "dogwoodprod"
REPLICA_ENTITY = "contact"


def replica_inputs(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame, list[str]]:
    replica = read_table(spark, tables, "contact_replica")
    changes = read_table(spark, tables, "contact_changes")
    return replica, changes, replica.columns


def refresh_replica(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Upsert change rows at or after the replica's high-water mark, keep identities,
    and drop contacts missing from a non-empty key set. Writes a new complete snapshot.

    The result depends only on the inputs, so a rerun writes the same snapshot.
    """
    replica, changes, columns = replica_inputs(spark, tables)
    latest = ops.latest_replica(replica)
    high = latest.agg(F.max(ops.version_ts())).first()[0]
    counted = changes.where(ops.version_ts() >= F.lit(high)) if high is not None else changes
    winners = ops.change_winners(counted, [c for c in columns if c != "auto_id"])
    refreshed = ops.upsert(latest, winners, columns)
    keys = read_keys(read_table(spark, tables, "key_lines"), REPLICA_ORG, REPLICA_ENTITY)
    result = ops.prune_to_keys(refreshed, keys)
    out = target or work_dir(spark, "replica-refresh")
    result.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def detect_deleted_records(spark: SparkSession, tables: str) -> DataFrame:
    """Replica contacts whose id is in no current key file line."""
    replica, _, _ = replica_inputs(spark, tables)
    keys = read_keys(read_table(spark, tables, "key_lines"), REPLICA_ORG, REPLICA_ENTITY)
    return ops.missing_from_keys(ops.latest_replica(replica), keys)


def late_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Change rows carrying a version older than the replica's."""
    replica, changes, _ = replica_inputs(spark, tables)
    return ops.late_rows(changes, ops.latest_replica(replica))


def version_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Contact versions (same modified time) that change rows give different contents:
    the cases where the refresh's winner rests on feed order, listed with the columns
    that disagree."""
    _, changes, columns = replica_inputs(spark, tables)
    return ops.version_conflicts(changes, [c for c in columns if c != "auto_id"])


def contact_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of every replicated contact, with the period it was current."""
    replica, changes, columns = replica_inputs(spark, tables)
    return ops.version_history(changes, ops.latest_replica(replica), columns)


def replica_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """Where replica contacts differ from their current source records, column by column.

    Rows that are not ``pending`` drifted: no change row accounts for them.
    """
    replica, changes, _ = replica_inputs(spark, tables)
    attributes = load_catalog(spark, tables).entity_attributes(REPLICA_ORG, REPLICA_ENTITY)
    source = current_records(read_table(spark, tables, "source_records"), REPLICA_ORG, REPLICA_ENTITY).dropDuplicates(["record_id"])
    return ops.divergence(ops.latest_replica(replica), source, changes, source_columns(attributes, RECORD_ARRAYS))
