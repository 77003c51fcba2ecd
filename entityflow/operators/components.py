"""Connected components of links between nodes, as Spark joins.

Every node is linked to the smallest node it knows of; each round, a node passes the
smallest of its neighbours on to all the others (a star around the smallest). Two kinds
of rounds take turns: one links larger neighbours to the smallest, the other links
smaller ones. The links end as one star per component, in a number of rounds that grows
with the logarithm of its longest chain. Only links travel, never more of them than at
the start, and each round is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityflow.session import cut_lineage


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link every node's larger (or smaller) neighbours to the smallest node around it."""
    both = links.select("a", "b") if not larger else links.select("a", "b").union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    if larger:
        told = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        told = both.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        told = told.union(smallest.select("a", F.col("low").alias("b")))
    return told.where("a <> b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """For links ``a``-``b``, each linked node (``node``) and its component's smallest node (``root``).

    Direction, repeats and self-links do not matter; links with a null end are ignored.
    Nodes without a link to another node do not appear; no links give no rows.
    """
    current = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        # Not settled while some node has two parents or a parent that has a parent itself.
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        current = cut_lineage(_star(_star(current, larger=True), larger=False))
