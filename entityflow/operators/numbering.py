"""Gap-free row numbering, skipping and taking in a global order.

``number_rows`` never runs an unpartitioned window over the data. The frame is range
partitioned by the ordering, sorted within partitions, and each row gets its
partition id and its position inside the partition. That result is checkpointed so
the per-partition counts and the final numbers come from the same rows, even after a
lost executor. Cumulative partition sizes (one row per partition) are then added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entityflow.session import cut_lineage

#: ``monotonically_increasing_id`` keeps the partition id above bit 33.
_PARTITION_SHIFT = 33


#: Up to so many rows from the start are found by a top-k sort; more are numbered.
TOP_ROWS = 100_000


def total_order(df: DataFrame, order: list[Column]) -> list[Column]:
    """``order``, with rows that tie ordered by a hash of their contents, so that they spread over partitions."""
    plain = [F.col(f"`{c}`").cast("string") if "map<" in kind else F.col(f"`{c}`") for c, kind in df.dtypes]
    return [*order, F.xxhash64(*plain)]


def number_rows(df: DataFrame, order: list[Column], start: int = 0, name: str = "idx") -> DataFrame:
    """Add ``name``: start, start+1, ... in ``order``; ties get consecutive numbers.

    Rows that tie, such as records without an id, are ordered by a hash of their contents,
    so that many of them spread over several partitions.
    """
    order = total_order(df, order)
    local = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mono", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mono"), _PARTITION_SHIFT))
        .withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT))
        .drop("_mono")
    )
    local = cut_lineage(local)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    # one row per partition: small by construction, so it is broadcast
    numbered = local.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        name, (F.lit(start) + F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos")).cast("bigint")
    ).drop("_part", "_pos", "_off")


def skip_take(df: DataFrame, order: list[Column], drop: int = 0, take: int | None = None, name: str = "idx") -> DataFrame:
    """Rows with ``drop <= idx < drop + take`` (no upper bound without ``take``)."""
    if take is not None and drop + take <= TOP_ROWS:
        df = df.orderBy(*total_order(df, order)).limit(drop + take)
    numbered = number_rows(df, order, 0, name)
    cond = F.col(name) >= drop
    if take is not None:
        cond = cond & (F.col(name) < drop + take)
    return numbered.where(cond)
