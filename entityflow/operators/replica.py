"""Replica maintenance: latest replica rows, change winners, upserts with stable identities.

A change row's version is ``ts = coalesce(modifiedon, createdon)``; between two rows of
one contact the larger ``(ts, change_seq)`` wins. Winners are chosen with ``max_by``
aggregates, which combine map-side, so one very busy contact never lands whole in a
single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityflow.operators.asof import next_after
from entityflow.operators.numbering import number_rows
from entityflow.operators.typed import SourceColumn


def version_ts() -> Column:
    return F.coalesce(F.col("modifiedon"), F.col("createdon"))


def latest_replica(replica: DataFrame, key: str = "contactid") -> DataFrame:
    """One row per key: the row with the largest ``auto_id``."""
    cols = replica.columns
    best = replica.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("auto_id")).alias("_r"))
    return best.select("_r.*").select(*cols)


def change_winners(changes: DataFrame, columns: Sequence[str], key: str = "contactid") -> DataFrame:
    """Per key, the change row with the largest ``(ts, change_seq)``; identical repeats
    collapse on their own. Returns ``columns`` plus ``ts`` and ``change_seq``."""
    rows = changes.select(*columns, "change_seq").withColumn("ts", version_ts())
    order = F.struct(F.col("ts"), F.col("change_seq"))
    best = rows.groupBy(key).agg(F.max_by(F.struct(*rows.columns), order).alias("_w"))
    return best.select("_w.*")


def upsert(replica_latest: DataFrame, winners: DataFrame, columns: Sequence[str], key: str = "contactid") -> DataFrame:
    """Winners replace their contact's columns keeping ``auto_id``; new contacts get new
    ``auto_id`` values above every existing one, in key order."""
    data_cols = [c for c in columns if c not in ("auto_id", key)]
    joined = replica_latest.alias("r").join(winners.alias("w"), key, "full")
    merged = joined.select(
        F.col(key),
        F.col("r.auto_id").alias("auto_id"),
        *[
            F.when(F.col("w.change_seq").isNotNull(), F.col(f"w.{c}")).otherwise(F.col(f"r.{c}")).alias(c)
            for c in data_cols
        ],
    )
    existing = merged.where(F.col("auto_id").isNotNull())
    fresh = merged.where(F.col("auto_id").isNull()).drop("auto_id")
    top = replica_latest.agg(F.max("auto_id")).first()[0]
    numbered = number_rows(fresh, [F.col(key)], start=(top or 0) + 1, name="auto_id")
    return existing.unionByName(numbered.select(*existing.columns)).select(*columns)


def prune_to_keys(replica: DataFrame, keys: DataFrame, key: str = "contactid") -> DataFrame:
    """Remove rows whose key is not exactly a key of a non-empty key set."""
    if keys.limit(1).count() == 0:
        return replica
    ids = keys.select(F.col("key").alias(key)).distinct()
    return replica.join(ids, key, "left_semi").select(*replica.columns)


def missing_from_keys(replica_latest: DataFrame, keys: DataFrame, key: str = "contactid") -> DataFrame:
    """Replica rows whose key equals no key; nothing when the key set is empty."""
    if keys.limit(1).count() == 0:
        return replica_latest.limit(0).select(key, "auto_id")
    ids = keys.select(F.col("key").alias(key)).distinct()
    return replica_latest.join(ids, key, "left_anti").select(key, "auto_id")


def late_rows(changes: DataFrame, replica_latest: DataFrame, key: str = "contactid") -> DataFrame:
    """Change rows (exact repeats once) older than their contact's replica row."""
    current = replica_latest.select(key, version_ts().alias("replica_ts"))
    rows = changes.dropDuplicates().select("change_seq", "change_file", key, version_ts().alias("ts"))
    return rows.join(current, key).where(F.col("ts") < F.col("replica_ts")).select(
        "change_seq", "change_file", key, "ts", "replica_ts"
    )


def version_conflicts(changes: DataFrame, columns: Sequence[str], key: str = "contactid") -> DataFrame:
    """Versions of a contact that change rows give different contents.

    Rows of one contact with the same ``ts`` but different ``columns`` tie on time, so
    the refresh keeps the one with the larger ``change_seq``: feed order alone decides.
    One row per such (key, ts): ``contents`` (distinct contents), ``first_seq``,
    ``last_seq`` (the row the refresh keeps) and ``columns`` (those that differ, in
    table order). Exact repeats collapse in the first aggregation; every aggregate
    combines map-side, so a very busy contact is summed in pieces.
    """
    data = [c for c in columns if c != key]
    rows = changes.select(key, version_ts().alias("ts"), *data, "change_seq")
    contents = rows.groupBy(key, "ts", *data).agg(
        F.min("change_seq").alias("first_seq"), F.max("change_seq").alias("last_seq")
    )
    n = F.count(F.lit(1))
    differs = {
        c: F.coalesce(F.min(c) != F.max(c), F.lit(False)) | ((F.count(c) > 0) & (F.count(c) < n))
        for c in data
    }
    per_version = contents.groupBy(key, "ts").agg(
        n.alias("contents"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        F.filter(F.array(*[F.when(d, F.lit(c)) for c, d in differs.items()]), lambda x: x.isNotNull()).alias("columns"),
    )
    return per_version.where(F.col("contents") > 1).select(
        key, "ts", F.col("contents").cast("bigint"), "first_seq", "last_seq", "columns"
    )


def version_history(changes: DataFrame, replica_latest: DataFrame, columns: Sequence[str], key: str = "contactid") -> DataFrame:
    """Every version of every record with the period it was current.

    A version is (key, ts). Of rows that give the same one, the change row with the largest
    ``change_seq`` counts, or the replica's row without any. Rows are reduced and joined by key
    and time, so that a record with very many versions spreads over the tasks.
    """
    data = [c for c in columns if c not in ("auto_id", key)]
    loaded = replica_latest.select(key, version_ts().alias("valid_from"), F.lit(None).cast("bigint").alias("change_seq"), *data)
    versions = changes.select(key, version_ts().alias("valid_from"), "change_seq", *data).unionByName(loaded)
    rank = F.struct(F.col("change_seq").isNotNull(), "change_seq")
    counted = versions.groupBy(key, "valid_from").agg(F.max_by(F.struct("change_seq", *data), rank).alias("version"))
    periods = next_after(versions.select(key, "valid_from").distinct(), [key], "valid_from", "valid_to")
    return counted.join(periods, [key, "valid_from"]).select(key, "valid_from", "valid_to", "version.*")


def divergence(
    replica_latest: DataFrame, source: DataFrame, changes: DataFrame, fed_by: dict[str, SourceColumn], key: str = "contactid"
) -> DataFrame:
    """Columns in which a replica record differs from its current source record.

    ``source`` has one current record per ``record_id``; ``fed_by`` says what feeds each replica
    column (one without a source counts as null there). ``pending`` tells whether a change row
    at or after the replica row's version explains the difference.
    """
    columns = [c for c in replica_latest.columns if c not in ("auto_id", key)]
    nothing = SourceColumn(F.lit(None).cast("string"), F.lit(None))
    sources = {c: fed_by.get(c, nothing) for c in columns}
    texts = F.struct(*(s.text.cast("string").alias(c) for c, s in sources.items()))
    values = F.struct(*(s.value.alias(c) for c, s in sources.items()))
    current = source.select(F.col("record_id").alias(key), texts.alias("_text"), values.alias("_value"))
    both = replica_latest.join(current, key)
    differing = F.array_compact(F.array(*(
        F.when(
            ~F.col(c).eqNullSafe(F.col("_value")[c]),
            F.struct(F.lit(c).alias("column_name"), F.col("_text")[c].alias("source_text"), F.col(c).cast("string").alias("replica_value")),
        )
        for c in columns
    )))
    found = both.select(key, version_ts().alias("_ts"), F.explode(differing).alias("d"))
    last_change = changes.groupBy(key).agg(F.max(version_ts()).alias("_changed"))
    pending = F.coalesce(F.col("_changed") >= F.col("_ts"), F.lit(False))
    return found.join(last_change, key, "left").select(key, "d.*", pending.alias("pending"))
