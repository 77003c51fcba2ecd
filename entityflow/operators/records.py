"""Record-level operators: conditions, filters and projections of current records.

Records carry ``attributes`` as ``array<struct<key, kind, text, type, target>>`` and
``formatted`` as ``array<struct<key, value>>``. The value of attribute ``a`` is the
last entry with key ``a``; an absent or unset entry counts as no value. Projections
that need the catalog collect one entity's attribute list (bounded by metadata) and
build all columns in a single ``select``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityflow.functions.casts import to_instant
from entityflow.functions.text import like
from entityflow.functions.values import entries_to_map, has_value, last_entry, pairs_to_map

# ---------------------------------------------------------------- conditions


def value_of(attribute: str) -> Column:
    """The entry holding ``attribute``'s value (its last entry), or null."""
    return last_entry(F.col("attributes"), attribute)


def text_of(attribute: str) -> Column:
    """``attribute``'s text when it has a value, else null."""
    e = value_of(attribute)
    return F.when(has_value(e), e.getField("text"))


def equal_condition(attribute: str, value: str) -> Column:
    """Value text equals ``value`` exactly; no value never matches."""
    return F.coalesce(text_of(attribute) == F.lit(value), F.lit(False))


def in_condition(attribute: str, values: Sequence[str]) -> Column:
    """Value text is one of ``values``; an empty list matches nothing."""
    if not values:
        return F.lit(False)
    return F.coalesce(text_of(attribute).isin(list(values)), F.lit(False))


def not_null_condition(attribute: str) -> Column:
    """The attribute has a value (an empty typed text counts)."""
    return has_value(value_of(attribute))


def window_start(days: int, as_of: datetime) -> datetime:
    """UTC midnight ``days`` days before ``as_of``."""
    as_of = as_of.astimezone(timezone.utc)
    day = as_of.replace(hour=0, minute=0, second=0, microsecond=0)
    return day - timedelta(days=days)


def last_days_condition(attribute: str, days: int, as_of: datetime) -> Column:
    """The value, read as an ISO-8601 instant, lies in [UTC midnight ``days`` before ``as_of``, ``as_of``]."""
    at = to_instant(text_of(attribute))
    lo = F.lit(window_start(days, as_of)).cast("timestamp")
    hi = F.lit(as_of.astimezone(timezone.utc)).cast("timestamp")
    return F.coalesce(at.between(lo, hi), F.lit(False))


def like_condition(attribute: str, pattern: str, case_sensitive: bool = True) -> Column:
    """The whole value text matches the SQL LIKE pattern."""
    return F.coalesce(like(text_of(attribute), pattern, case_sensitive), F.lit(False))


def filter_all(current: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    """Records meeting every condition; no conditions keeps every record."""
    cond = F.lit(True)
    for c in conditions:
        cond = cond & c
    return current.where(cond)


# ---------------------------------------------------------------- projections


def attribute_map() -> Column:
    """The record's attributes as ``map<key, struct<kind, text, type, target>>``, last key wins."""
    return entries_to_map(F.col("attributes"))


def formatted_map() -> Column:
    """The record's display texts as ``map<key, value>``, last key wins."""
    return pairs_to_map(F.col("formatted"))


def select_columns(current: DataFrame, names: Sequence[str]) -> DataFrame:
    """``(record_id, attrs)`` keeping only the listed names (exact match)."""
    wanted = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    return current.select(
        "record_id", F.map_filter(attribute_map(), lambda k, v: F.array_contains(wanted, k)).alias("attrs")
    )


def select_retrievable(current: DataFrame, retrievable_names: Sequence[str]) -> DataFrame:
    """``(record_id, attrs)`` keeping only the entity's retrievable attributes."""
    return select_columns(current, retrievable_names)


def fill_missing(current: DataFrame, retrievable_names: Sequence[str]) -> DataFrame:
    """``(record_id, attrs)`` with an explicit unset value for every missing retrievable attribute."""
    unset = F.struct(
        F.lit("unset").alias("kind"), F.lit("").alias("text"), F.lit("").alias("type"),
        F.lit(None).cast("string").alias("target"),
    )
    names = F.array(*[F.lit(n) for n in retrievable_names]) if retrievable_names else F.array().cast("array<string>")
    m = attribute_map()
    missing = F.filter(names, lambda n: ~F.map_contains_key(m, n))
    filler = F.map_from_arrays(missing, F.transform(missing, lambda n: unset))
    return current.select("record_id", F.map_concat(m, filler).alias("attrs"))


def expanded_columns(attributes: Sequence[dict], lookup_types: Sequence[str]) -> list[Column]:
    """One text column per retrievable attribute ('' when unset or absent) and, for
    lookups, ``<a>_target`` ('' unless the value is a reference)."""
    cols = []
    for a in attributes:
        name = a["attribute"]
        e = value_of(name)
        cols.append(F.when(has_value(e), F.coalesce(e.getField("text"), F.lit(""))).otherwise(F.lit("")).alias(name))
        if a["type"] in lookup_types:
            tgt = F.when(
                has_value(e) & (e.getField("kind") == "reference"), F.coalesce(e.getField("target"), F.lit(""))
            ).otherwise(F.lit(""))
            cols.append(tgt.alias(f"{name}_target"))
    return cols


def display_of(attribute: str) -> Column:
    """The record's display text for ``attribute`` (last wins), or null."""
    return last_entry(F.col("formatted"), attribute).getField("value")


def formatted_columns(attributes: Sequence[dict], types: Sequence[str], suffix: str = "_fV") -> list[Column]:
    """``<a><suffix>`` display texts for attributes of the given types (null when none)."""
    return [display_of(a["attribute"]).alias(a["attribute"] + suffix) for a in attributes if a["type"] in types]


def to_attribute_map(current: DataFrame, include_formatted: bool = True, suffix: str = "_formatted") -> DataFrame:
    """``(record_id, values)``: key → text ('' for unset) plus, optionally, key+suffix →
    display text; a display entry wins over an attribute key it collides with."""
    raw = F.transform_values(
        attribute_map(), lambda k, v: F.when(v.getField("kind") == "unset", F.lit("")).otherwise(
            F.coalesce(v.getField("text"), F.lit(""))
        )
    )
    if not include_formatted:
        return current.select("record_id", raw.alias("values"))
    shown = F.transform_keys(formatted_map(), lambda k, v: F.concat(k, F.lit(suffix)))
    kept = F.map_filter(raw, lambda k, v: ~F.map_contains_key(shown, k))
    return current.select("record_id", F.map_concat(kept, shown).alias("values"))
