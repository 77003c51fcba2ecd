"""Link jobs over associate and disassociate requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entityflow.operators import links as ops
from entityflow.sources.tables import read_table


def associate(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct links created by associate requests (linking twice equals once)."""
    return ops.associated(read_table(spark, tables, "link_requests"))


def disassociate(spark: SparkSession, tables: str) -> DataFrame:
    """Links removed while they existed; removing a missing link does nothing."""
    return ops.removed(read_table(spark, tables, "link_requests"))


def apply_link_requests(spark: SparkSession, tables: str) -> DataFrame:
    """The final link set after all requests in order."""
    return ops.final_links(read_table(spark, tables, "link_requests"))
