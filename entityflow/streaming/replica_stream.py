"""Keep the contact replica current as change files land (Structured Streaming).

The replica is the only state. Every micro-batch picks its winners per contact
(largest ``(ts, change_seq)``), merges them into the latest committed snapshot and
writes a new complete snapshot under its batch id. A change replaces a replica row
when its ``ts`` is at least the row's; between two changes the larger
``(ts, change_seq)`` wins. That merge is associative and idempotent, so the order of
arrival, repeated rows and replayed batches do not change the result, and a late,
older version never replaces a newer one. No watermark is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityflow.operators import replica as ops
from entityflow.operators.numbering import number_rows
from entityflow.session import work_dir
from entityflow.sources.tables import read_stream, read_table
from entityflow.streaming.snapshots import batch_dir, commit, committed_dirs

_TS, _SEQ = "_ts", "_seq"


def initial_state(replica: DataFrame) -> DataFrame:
    """The loaded replica as state: latest row per contact, its version, no change seq."""
    latest = ops.latest_replica(replica)
    return latest.withColumn(_TS, ops.version_ts()).withColumn(_SEQ, F.lit(None).cast("bigint"))


def merge_batch(state: DataFrame, batch: DataFrame, columns: list[str]) -> DataFrame:
    """Merge one micro-batch of change rows into the state."""
    data_cols = [c for c in columns if c != "auto_id"]
    winners = ops.change_winners(batch, data_cols)
    s, w = state.alias("s"), winners.alias("w")
    j = s.join(w, "contactid", "full")
    newer = F.col("w.change_seq").isNotNull() & (
        F.col("s.auto_id").isNull()
        | (F.col("w.ts") > F.col(f"s.{_TS}"))
        | ((F.col("w.ts") == F.col(f"s.{_TS}")) & (F.col(f"s.{_SEQ}").isNull() | (F.col("w.change_seq") > F.col(f"s.{_SEQ}"))))
    )
    merged = j.select(
        "contactid",
        F.col("s.auto_id").alias("auto_id"),
        *[F.when(newer, F.col(f"w.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in data_cols if c != "contactid"],
        F.when(newer, F.col("w.ts")).otherwise(F.col(f"s.{_TS}")).alias(_TS),
        F.when(newer, F.col("w.change_seq")).otherwise(F.col(f"s.{_SEQ}")).alias(_SEQ),
    )
    existing = merged.where(F.col("auto_id").isNotNull())
    fresh = merged.where(F.col("auto_id").isNull()).drop("auto_id")
    top = state.agg(F.max("auto_id")).first()[0]
    numbered = number_rows(fresh, [F.col("contactid")], start=(top or 0) + 1, name="auto_id")
    return existing.unionByName(numbered).select(*columns, _TS, _SEQ)


def latest_snapshot(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame | None:
    dirs = committed_dirs(spark, root, "snapshots")
    if not dirs:
        return None
    snap = spark.read.parquet(dirs[-1])
    return snap.select(*columns) if columns else snap.drop(_TS, _SEQ)


def start(spark: SparkSession, tables: str, root: str, max_files_per_trigger: int = 1000, trigger: dict | None = None):
    """Start the stream over landed change files; returns the running query.

    By default it ends with the files landed so far; ``trigger`` takes other options, such as
    ``{"processingTime": "1 minute"}`` to keep running.
    """
    replica = read_table(spark, tables, "contact_replica")
    columns = replica.columns
    changes = read_stream(spark, tables, "contact_changes", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        earlier = committed_dirs(spark, root, "snapshots", before=batch_id)
        state = spark.read.parquet(earlier[-1]) if earlier else initial_state(replica)
        merged = merge_batch(state, batch, columns)
        merged.write.mode("overwrite").parquet(batch_dir(root, "snapshots", batch_id))
        commit(spark, root, batch_id)

    return (
        changes.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def stream_replica(
    spark: SparkSession, tables: str, target: str | None = None, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Run the stream until every landed change file is processed; return the replica.

    With the same ``target`` a later run resumes from its checkpoint.
    """
    root = target or work_dir(spark, "replica-stream")
    query = start(spark, tables, root, max_files_per_trigger)
    query.awaitTermination()
    columns = read_table(spark, tables, "contact_replica").columns
    snap = latest_snapshot(spark, root, columns)
    if snap is None:
        return ops.latest_replica(read_table(spark, tables, "contact_replica"))
    return snap
