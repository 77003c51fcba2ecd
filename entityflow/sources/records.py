"""Decoded records landed earlier: the current version of each record.

Rows repeat and records are re-extracted with changed values. The current records of
an entity are its distinct rows that carry, per non-null ``record_id``, the latest
``extracted_at``; rows without an id all remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECORD_COLUMNS = ["org", "entity", "record_id", "attributes", "formatted", "extracted_at"]


def current_records(records: DataFrame, org: str | None = None, entity: str | None = None) -> DataFrame:
    """Current records of one org and entity (or all of them when not given).

    The filters reach the Parquet scan. Rows with an id are ranked in one shuffle by
    (org, entity, record_id); the duplicate removal that follows reuses that
    partitioning. Rows without an id take a separate, evenly hashed path so that they
    never gather in a single task.
    """
    df = records.select(*RECORD_COLUMNS)
    if org is not None:
        df = df.where(F.col("org") == org)
    if entity is not None:
        df = df.where(F.col("entity") == entity)
    key = ["org", "entity", "record_id"]
    with_id = df.where(F.col("record_id").isNotNull())
    latest = F.max("extracted_at").over(Window.partitionBy(*key))
    kept = (
        with_id.withColumn("_latest", latest)
        .where(F.col("extracted_at") == F.col("_latest"))
        .drop("_latest")
        .dropDuplicates()
    )
    without_id = df.where(F.col("record_id").isNull()).dropDuplicates()
    return kept.unionByName(without_id)
