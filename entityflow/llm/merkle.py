"""Merkle manifest of a table: one hash for all rows, and for each row the way to prove it is among them.

Every row is a leaf of its group's tree. Consecutive nodes, ``FAN_OUT`` at a time, form a
run whose hash is a node of the next level, until one node is left; the groups' roots are
the leaves of one more tree. A level is one join: the first node of each run (slot zero)
computes the positions of its siblings from their slot offsets, looks them up, and emits
the run's parent. Trees climb side by side, so that the number of rounds is the height of
the largest one. A busy group spreads over all tasks, as joins are by group and position.

Proofs go the other way: each run learns its way to the root from its parent's run, and
the leaves join the lowest runs once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entityflow.operators.numbering import number_rows
from entityflow.session import cut_lineage

FAN_OUT = 16
#: Characters of a digest: SHA-256 in hexadecimal.
DIGEST = 64
#: Leaves of a tree are counted in stretches of at most so many.
_STRETCH = 1 << 16
PATH = "array<struct<slot:int,digests:string>>"


def row_digest(*fields: Column) -> Column:
    """Hash of a row's fields: each its length in UTF-8 bytes, ``:`` and value, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves (``tree``, ``digest``, ``row``) in order, with ``idx`` from 0 and ``n``, the leaves of their tree."""
    numbered = number_rows(leaves, [F.col("tree"), F.col("place")], name="number").withColumn("stretch", F.floor(F.col("number") / _STRETCH))
    stretches = numbered.groupBy("tree", "stretch").agg(F.min("number").alias("first"), F.count("*").alias("some"))
    tree = Window.partitionBy("tree")
    sizes = stretches.select("tree", "stretch", F.min("first").over(tree).alias("first"), F.sum("some").over(tree).alias("n"))
    placed = numbered.join(sizes, ["tree", "stretch"])
    return placed.select("tree", (F.col("number") - F.col("first")).alias("idx"), "n", "digest", "row")


def _runs(nodes: DataFrame) -> DataFrame:
    """Each run of nodes (``tree``, ``run``), with its digests from left to right and its tree's nodes ``n``."""
    zero = nodes.where(F.col("idx") % FAN_OUT == 0).select(
        "tree", "n", F.floor(F.col("idx") / FAN_OUT).alias("run"),
        F.explode(F.sequence("idx", F.least(F.col("idx") + FAN_OUT, "n") - 1)).alias("idx"),
    )
    siblings = zero.join(nodes.select("tree", "idx", "digest"), ["tree", "idx"]).groupBy("tree", "run", "n")
    in_order = F.sort_array(F.collect_list(F.struct("idx", "digest")))
    return cut_lineage(siblings.agg(F.array_join(in_order["digest"], "").alias("digests")))


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level, lowest first, and one node per tree that is left in the end."""
    levels, most = [], nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        runs = _runs(nodes)
        levels.append(runs)
        # a tree that is down to one node keeps it while others climb on
        digest = F.when(F.col("n") == 1, F.col("digests")).otherwise(F.sha2("digests", 256))
        nodes = runs.select("tree", F.col("run").alias("idx"), F.ceil(F.col("n") / FAN_OUT).alias("n"), digest.alias("digest"))
        most = -(-most // FAN_OUT)
    return levels, nodes


def _with_paths(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Add ``path`` and what else ``tops`` has (one row per ``tree``) to the lowest nodes."""
    above = tops.withColumn("idx", F.lit(0).cast("bigint"))
    lower = [nodes, *(runs.select("tree", F.col("run").alias("idx")) for runs in levels)][: len(levels)]
    for runs, below in zip(reversed(levels), reversed(lower), strict=True):
        known = runs.join(above.withColumnRenamed("idx", "run"), ["tree", "run"])
        step = F.array(F.struct((F.col("idx") % FAN_OUT).cast("int").alias("slot"), "digests"))
        path = F.when(F.col("n_run") == 1, F.col("path")).otherwise(F.concat(step, "path"))
        placed = below.withColumn("run", F.floor(F.col("idx") / FAN_OUT))
        above = placed.join(known.withColumnRenamed("n", "n_run"), ["tree", "run"]).withColumn("path", path).drop("run", "n_run", "digests")
    return above if levels else nodes.join(above, ["tree", "idx"])


def manifest(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Add ``subroot`` (the root of its group's tree), ``root`` and ``path`` to each row.

    ``rows`` has a digest of each row in ``leaf``, and small columns only, as they travel along.
    Leaves ascend by ``order`` in their group, nulls first; rows that tie are ordered by a hash of
    their columns, and repeated rows are leaves of their own. Groups are in bytewise order, null
    being one, the first. ``path`` has a run per level up to the root: its digests, and which slot
    the way comes through. Levels with a single node of a tree have no run. No rows give no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = rows.drop("subroot", "root", "path")
    leaves = cut_lineage(kept.select(tree.alias("tree"), F.col(order).alias("place"), F.col("leaf").alias("digest"), F.struct(*kept.columns).alias("row")))
    nodes = cut_lineage(_placed(leaves))
    levels, subroots = _climb(nodes)
    named = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest", F.struct("tree", "digest").alias("row"))
    groups = cut_lineage(_placed(named))
    group_levels, root = _climb(groups)
    found = root.first()
    start = root.select("tree", F.array().cast(PATH).alias("path"))
    tops = _with_paths(groups, group_levels, start).select("row.tree", F.col("row.digest").alias("subroot"), "path")
    proved = _with_paths(nodes.select("tree", "idx", "row"), levels, cut_lineage(tops))
    return proved.select("row.*", "subroot", F.lit(found and found["digest"]).cast("string").alias("root"), "path")


def siblings(path: Column) -> Column:
    """The digests beside the way to the root, level by level, from left to right."""
    def others(step: Column) -> Column:
        before = step["slot"] * DIGEST
        return F.concat(F.substr(step["digests"], F.lit(1), before), F.substr(step["digests"], before + DIGEST + 1))

    return F.array_join(F.transform(path, others), "")


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``; any change of its row changes it."""
    def parent(digest: Column, step: Column) -> Column:
        return F.sha2(F.overlay(step["digests"], digest, step["slot"] * DIGEST + 1), 256)

    return F.aggregate(path, leaf, parent)
