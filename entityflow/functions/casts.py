"""Text → typed values, following the catalog's attribute types.

Every conversion is a built-in expression guarded by a shape check, so text that does
not convert yields null (and can be reported) instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from entityflow.sources.metadata import LOOKUP_TYPES, OPTION_TYPES

INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
DECIMAL_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
#: An ISO-8601 instant with date and time; the zone is ``Z`` or an offset.
INSTANT_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})\z"
#: As above, with the zone optional (a zoneless text is read as UTC).
INSTANT_TEXT_ANY_ZONE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z"

#: Attribute types stored as text.
STRING_TYPES = ("String", "Memo", "EntityName", "Uniqueidentifier", "ManagedProperty", "PartyList", "CalendarRules")


def spark_type(attr_type: str, precision: int | None) -> str | None:
    """The Spark SQL type of an attribute's value column; None when it has no column."""
    if attr_type in STRING_TYPES or attr_type in LOOKUP_TYPES:
        return "string"
    if attr_type in ("Integer",) or attr_type in OPTION_TYPES:
        return "int"
    if attr_type == "BigInt":
        return "bigint"
    if attr_type == "Double":
        return "double"
    if attr_type == "Decimal":
        return f"decimal(38,{10 if precision is None else precision})"
    if attr_type == "Money":
        return "decimal(19,4)"
    if attr_type == "Boolean":
        return "boolean"
    if attr_type == "DateTime":
        return "timestamp"
    return None


def to_instant(text: Column, require_zone: bool = False) -> Column:
    """An ISO-8601 instant as a timestamp; null when the text is not one."""
    pattern = INSTANT_TEXT if require_zone else INSTANT_TEXT_ANY_ZONE
    # without a zone the session's would count
    zoned = F.when(text.rlike(INSTANT_TEXT), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(pattern), zoned.try_cast("timestamp"))


def convert(text: Column, attr_type: str, precision: int | None = None) -> Column:
    """Convert ``text`` to the attribute type's column type (null when it does not convert)."""
    target = spark_type(attr_type, precision)
    if target is None or target == "string":
        return text.cast("string")
    if target in ("int", "bigint"):
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast(target))
    if target.startswith("decimal"):
        return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(target))
    if target == "double":
        return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    if target == "boolean":
        return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
    if target == "timestamp":
        return to_instant(text)
    return text.cast("string")
