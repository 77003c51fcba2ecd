"""Attribute values: classification of decoded XML values and last-wins lookups.

A value is ``struct<kind, text, type, target>`` with ``kind`` one of ``typed``,
``reference``, ``option`` or ``unset``. Records keep their attributes as an array of
``struct<key, kind, text, type, target>``; where a key repeats, its last entry wins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from entityflow.functions.xml import is_nil

VALUE_TYPE = "struct<kind:string,text:string,type:string,target:string>"
ENTRY_TYPE = "struct<key:string,kind:string,text:string,type:string,target:string>"


def type_name(raw_type: Column) -> Column:
    """An ``i:type`` value without any prefix up to the first colon; '' when absent."""
    return F.regexp_replace(F.coalesce(raw_type, F.lit("")), r"^[^:]*:", "")


def classify_value(v: Column) -> Column:
    """Classify a decoded ``value`` element (``struct<_VALUE,_type,_nil,Id,LogicalName,Value>``).

    First match wins: a ``Value`` child makes an option, ``Id`` with ``LogicalName`` a
    reference, a nil element unset, anything else typed text.
    """
    t = type_name(v.getField("_type"))
    option = v.getField("Value").isNotNull()
    reference = v.getField("Id").isNotNull() & v.getField("LogicalName").isNotNull()
    nil = is_nil(v.getField("_nil"))
    kind = (
        F.when(option, "option")
        .when(reference, "reference")
        .when(nil, "unset")
        .otherwise("typed")
    )
    text = (
        F.when(option, v.getField("Value"))
        .when(reference, v.getField("Id"))
        .when(nil, F.lit(""))
        .otherwise(F.coalesce(v.getField("_VALUE"), F.lit("")))
    )
    target = F.when(~option & reference, v.getField("LogicalName"))
    return F.struct(kind.alias("kind"), text.alias("text"), t.alias("type"), target.alias("target"))


def unique_keys(keys: Column) -> Column:
    """Whether an array of keys holds no null and no repeated key (native, no lambda)."""
    return F.size(F.array_distinct(F.array_compact(keys))) == F.size(keys)


def last_wins(entries: Column, key: str = "key") -> Column:
    """Keep, for each non-null key, only its last entry; order is otherwise preserved.

    Lambdas run interpreted, so the usual case, keys already non-null and distinct, is
    found natively (a field of an array of structs is a native array) and returned as
    it is. Otherwise, in the reversed array an entry is kept when it is the first one
    with its key, found with one native ``array_position`` per entry.
    """
    rev = F.reverse(entries)
    keys = F.transform(rev, lambda x: x.getField(key))
    kept = F.filter(
        rev,
        lambda x, i: x.getField(key).isNotNull() & (F.array_position(keys, x.getField(key)) == i + 1),
    )
    return F.when(unique_keys(entries.getField(key)), entries).otherwise(F.reverse(kept))


def keyed_map(
    pairs: Column, key: str = "key", value: str = "value", convert: Callable[[Column], Column] | None = None
) -> Column:
    """``array<struct<key, value>>`` → ``map<key, value>``, last key wins; ``convert``
    maps each kept value (the only lambda pass when keys are already distinct)."""
    kept = last_wins(pairs, key)
    values = kept.getField(value)
    return F.map_from_arrays(kept.getField(key), values if convert is None else F.transform(values, convert))


def entries_to_map(entries: Column) -> Column:
    """``array<struct<key, kind, text, type, target>>`` → ``map<key, value>``, last key wins."""
    kept = last_wins(entries)
    return F.map_from_arrays(
        kept.getField("key"),
        F.transform(
            kept,
            lambda e: F.struct(
                e.getField("kind").alias("kind"),
                e.getField("text").alias("text"),
                e.getField("type").alias("type"),
                e.getField("target").alias("target"),
            ),
        ),
    )


def pairs_to_map(pairs: Column, key: str = "key", value: str = "value") -> Column:
    """``array<struct<key, value>>`` → ``map<string, string>``, last key wins."""
    return keyed_map(pairs, key, value)


def last_entry(entries: Column, name: str) -> Column:
    """The last entry of ``entries`` whose key is ``name`` (a string or column); null if none."""
    k = F.lit(name) if isinstance(name, str) else name
    return F.try_element_at(F.filter(entries, lambda e: e.getField("key") == k), F.lit(-1))


def has_value(entry: Column) -> Column:
    """An entry counts as a value when present and not unset."""
    return entry.isNotNull() & (entry.getField("kind") != "unset")
