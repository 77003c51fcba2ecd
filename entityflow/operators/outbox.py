"""Request outbox: the XML bodies of the write requests that scripts and link requests send.

Bodies are assembled with string expressions (values are XML-escaped); each value is
tagged with the type its attribute declares, an unset value is nil. One row per
request, so the outbox can be sent by any number of parallel senders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityflow.sources.metadata import LOOKUP_TYPES, OPTION_TYPES

#: The ``i:type`` a value of each attribute type is sent with.
VALUE_TAGS = {
    "String": "c:string",
    "Memo": "c:string",
    "EntityName": "c:string",
    "Uniqueidentifier": "d:guid",
    "Integer": "c:int",
    "BigInt": "c:long",
    "Double": "c:double",
    "Decimal": "c:decimal",
    "Boolean": "c:boolean",
    "DateTime": "c:dateTime",
    "Money": "a:Money",
    "Picklist": "a:OptionSetValue",
    "State": "a:OptionSetValue",
    "Status": "a:OptionSetValue",
    "Lookup": "a:EntityReference",
    "Customer": "a:EntityReference",
    "Owner": "a:EntityReference",
}


#: Namespaces that every body declares for its prefixes.
NAMESPACES = (
    ' xmlns="http://schemas.microsoft.com/xrm/2011/Contracts/Services"'
    ' xmlns:a="http://schemas.microsoft.com/xrm/2011/Contracts"'
    ' xmlns:b="http://schemas.datacontract.org/2004/07/System.Collections.Generic"'
    ' xmlns:c="http://www.w3.org/2001/XMLSchema"'
    ' xmlns:d="http://schemas.microsoft.com/2003/10/Serialization/"'
    ' xmlns:i="http://www.w3.org/2001/XMLSchema-instance"'
)


def escape(c: Column) -> Column:
    """XML-escape a text (ampersand first); characters that XML cannot hold are left out."""
    c = F.regexp_replace(c, r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]", "")
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c


def _tag_of(type_col: Column) -> Column:
    expr = F.lit("c:string")
    for t, tag in VALUE_TAGS.items():
        expr = F.when(type_col == t, F.lit(tag)).otherwise(expr)
    return expr


def value_xml(type_col: Column, text: Column, target: Column) -> Column:
    """One ``KeyValuePairOfstringanyType`` value element."""
    tag = _tag_of(type_col)
    t = escape(text)
    wrapped = F.when(
        type_col.isin("Money", *OPTION_TYPES),
        F.concat(F.lit('<b:value i:type="'), tag, F.lit('"><a:Value>'), t, F.lit("</a:Value></b:value>")),
    ).when(
        type_col.isin(*LOOKUP_TYPES),
        F.concat(
            F.lit('<b:value i:type="'), tag, F.lit('"><a:Id>'), t, F.lit("</a:Id><a:LogicalName>"),
            escape(F.coalesce(target, F.lit(""))), F.lit("</a:LogicalName></b:value>"),
        ),
    ).otherwise(F.concat(F.lit('<b:value i:type="'), tag, F.lit('">'), t, F.lit("</b:value>")))
    return F.when(text.isNull(), F.lit('<b:value i:nil="true"/>')).otherwise(wrapped)


def pair_xml(attribute: Column, value: Column) -> Column:
    return F.concat(
        F.lit("<a:KeyValuePairOfstringanyType><b:key>"), escape(attribute), F.lit("</b:key>"), value,
        F.lit("</a:KeyValuePairOfstringanyType>"),
    )


def command_bodies(changes: DataFrame, values: DataFrame) -> DataFrame:
    """Create, update and delete bodies.

    ``changes``: (script_id, seq, action, entity, record_id); ``values``: (script_id,
    seq, attribute, type, text, target) for creates and updates.
    """
    pairs = values.groupBy("script_id", "seq").agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct("attribute", pair_xml(F.col("attribute"), value_xml(F.col("type"), F.col("text"), F.col("target"))).alias("xml")))),
                lambda s: s.getField("xml"),
            ),
            "",
        ).alias("_pairs")
    )
    j = changes.join(pairs, ["script_id", "seq"], "left")
    entity = escape(F.col("entity"))
    rid = escape(F.coalesce(F.col("record_id"), F.lit("")))
    attrs = F.concat(F.lit("<a:Attributes>"), F.coalesce(F.col("_pairs"), F.lit("")), F.lit("</a:Attributes>"))
    body = (
        F.when(
            F.col("action") == "create",
            F.concat(
                F.lit(f"<Create{NAMESPACES}><entity>"), attrs, F.lit("<a:Id>"), rid, F.lit("</a:Id><a:LogicalName>"), entity,
                F.lit("</a:LogicalName></entity></Create>"),
            ),
        )
        .when(
            F.col("action") == "update",
            F.concat(
                F.lit(f"<Update{NAMESPACES}><entity>"), attrs, F.lit("<a:Id>"), rid, F.lit("</a:Id><a:LogicalName>"), entity,
                F.lit("</a:LogicalName></entity></Update>"),
            ),
        )
        .otherwise(F.concat(F.lit(f"<Delete{NAMESPACES}><entityName>"), entity, F.lit("</entityName><id>"), rid, F.lit("</id></Delete>")))
    )
    return j.select(
        F.lit("script").alias("source"), "script_id", "seq", F.initcap("action").alias("request"), "entity",
        F.col("record_id").alias("id"), body.alias("body"),
    )


def link_bodies(requests: DataFrame) -> DataFrame:
    """Associate and disassociate bodies, one per request with its distinct targets."""
    action = F.lower(F.trim(F.col("action")))
    reqs = requests.where(action.isin("associate", "disassociate")).withColumn("_action", action)
    refs = F.array_join(
        F.transform(
            F.array_distinct(F.coalesce(F.col("targets"), F.array().cast("array<struct<entity:string,id:string>>"))),
            lambda t: F.concat(
                F.lit("<a:EntityReference><a:Id>"), escape(F.coalesce(t.getField("id"), F.lit(""))),
                F.lit("</a:Id><a:LogicalName>"), escape(F.coalesce(t.getField("entity"), F.lit(""))),
                F.lit("</a:LogicalName></a:EntityReference>"),
            ),
        ),
        "",
    )
    tag = F.initcap("_action")
    body = F.concat(
        F.lit("<"), tag, F.lit(f"{NAMESPACES}><entityName>"), escape(F.col("source_entity")), F.lit("</entityName><entityId>"),
        escape(F.col("source_id")), F.lit("</entityId><relationship><a:SchemaName>"), escape(F.col("relationship")),
        F.lit("</a:SchemaName></relationship><relatedEntities>"), refs, F.lit("</relatedEntities></"), tag, F.lit(">"),
    )
    return reqs.select(
        F.lit("link").alias("source"), F.lit(None).cast("string").alias("script_id"), F.col("request_seq").alias("seq"),
        tag.alias("request"), F.col("source_entity").alias("entity"), F.col("source_id").alias("id"), body.alias("body"),
    )
