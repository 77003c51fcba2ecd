"""Record links: associate and disassociate requests applied in request order.

A link is ``(org, relationship, source_entity, source_id, target_entity, target_id)``.
An associate always leaves the link present and a disassociate always leaves it
absent, so a link exists before a request exactly when its latest earlier request was
an associate. The final set therefore needs only a ``max_by`` per link, and the
effective removals an as-of lookup of the previous request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityflow.operators.asof import last_before

LINK = ["org", "relationship", "source_entity", "source_id", "target_entity", "target_id"]


def link_events(requests: DataFrame) -> DataFrame:
    """One row per (link, request): ``request_seq`` and ``action`` (associate/disassociate).

    Other actions do nothing; null or empty target lists name no link.
    """
    action = F.lower(F.trim(F.col("action")))
    return (
        requests.where(action.isin("associate", "disassociate"))
        .select(
            "request_seq", "org", "relationship", "source_entity", "source_id",
            action.alias("action"), F.explode("targets").alias("t"),
        )
        .select(
            "request_seq", "org", "relationship", "source_entity", "source_id",
            F.col("t.entity").alias("target_entity"), F.col("t.id").alias("target_id"), "action",
        )
        .dropDuplicates([*LINK, "request_seq"])
    )


def associated(requests: DataFrame) -> DataFrame:
    """Every distinct link named by an associate request."""
    return link_events(requests).where(F.col("action") == "associate").select(*LINK).distinct()


def removed(requests: DataFrame) -> DataFrame:
    """Distinct links removed by a disassociate request while they existed."""
    ev = link_events(requests)
    ev = last_before(ev, LINK, "request_seq", "action", "_previous")
    return (
        ev.where((F.col("action") == "disassociate") & (F.col("_previous") == "associate"))
        .select(*LINK)
        .distinct()
    )


def final_links(requests: DataFrame) -> DataFrame:
    """Links present after applying every request in order, starting from none."""
    ev = link_events(requests)
    last = ev.groupBy(*LINK).agg(F.max_by("action", "request_seq").alias("last"))
    return last.where(F.col("last") == "associate").select(*LINK)
