"""As-of lookups in a sequence: the last earlier value per key, without hot-key windows.

A plain window partitioned by key would put every row of a busy key in one task. Here
the order axis is cut into buckets of ``bucket_size`` positions: a window runs inside
each (key, bucket), and the last value of every earlier bucket arrives through a small
per-bucket summary (one row per key and bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entityflow.operators.numbering import number_rows

DEFAULT_BUCKET = 4096


def last_before(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    bucket_size: int = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among rows with equal ``keys`` and a
    strictly smaller ``order`` (null when there is none).

    ``order`` is numeric and unique within a key for rows that carry a value.
    """
    keys = list(keys)
    b = "_bucket"
    df = rows.withColumn(b, F.floor(F.col(order) / bucket_size))
    in_bucket = Window.partitionBy(*keys, b).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_inside", F.last(F.col(value), ignorenulls=True).over(in_bucket))
    bucket_last = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, b)
        .agg(F.max_by(F.col(value), F.col(order)).alias("_bucket_last"))
    )
    # one row per key and bucket; a key has at most (its rows / bucket_size) + 1 buckets
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    before = (
        df.select(*keys, b)
        .distinct()
        .join(bucket_last, [*keys, b], "left")
        .select(*keys, b, F.last("_bucket_last", ignorenulls=True).over(earlier).alias("_before"))
    )
    return (
        df.join(before, [*keys, b], "left")
        .withColumn(out, F.coalesce(F.col("_inside"), F.col("_before")))
        .drop(b, "_inside", "_before")
    )


def sum_before(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    bucket_size: int = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows with equal ``keys`` and a strictly
    smaller ``order`` (0 when there are none), using the same bucketing as
    :func:`last_before`."""
    keys = list(keys)
    b = "_bucket"
    df = rows.withColumn(b, F.floor(F.col(order) / bucket_size))
    in_bucket = Window.partitionBy(*keys, b).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_inside", F.coalesce(F.sum(F.col(value)).over(in_bucket), F.lit(0)))
    totals = df.groupBy(*keys, b).agg(F.sum(F.coalesce(F.col(value), F.lit(0))).alias("_bucket_sum"))
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*keys, b, F.coalesce(F.sum("_bucket_sum").over(earlier), F.lit(0)).alias("_before"))
    return (
        df.join(before, [*keys, b], "left")
        .withColumn(out, F.col("_inside") + F.coalesce(F.col("_before"), F.lit(0)))
        .drop(b, "_inside", "_before")
    )


def next_after(rows: DataFrame, keys: Sequence[str], order: str, out: str, stretch_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Add ``out``: the next larger ``order`` among rows with equal ``keys`` (null for the last).

    ``rows`` has few columns and ``order`` is unique within a key. All rows are numbered in
    (keys, order) and cut into stretches of ``stretch_size``, whatever their keys; a window looks
    ahead inside a stretch, and the first row of the next one arrives through a join.
    """
    here = F.struct(*keys, order)
    numbered = number_rows(rows, [*map(F.col, keys), F.col(order)], name="_number").withColumn("_stretch", F.floor(F.col("_number") / stretch_size))
    first = numbered.where(F.col("_number") % stretch_size == 0).select((F.col("_stretch") - 1).alias("_stretch"), here.alias("_first"))
    ahead = F.lead(here).over(Window.partitionBy("_stretch").orderBy("_number"))
    following = numbered.withColumn("_ahead", ahead).join(first, "_stretch", "left").withColumn("_next", F.coalesce("_ahead", "_first"))
    same = F.struct(*(F.col("_next")[k] for k in keys)) == F.struct(*keys)
    return following.select(*rows.columns, F.when(same, F.col("_next")[order]).alias(out))
