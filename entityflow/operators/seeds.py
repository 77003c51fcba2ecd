"""Change scripts that recreate extracted records, with their links to each other, elsewhere.

Records that refer to one another cannot be created in any order. The script therefore
creates every record first, each under a ``refid`` made of its old id, and then links them
with updates that name those refids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityflow.functions.casts import INSTANT_TEXT, convert
from entityflow.functions.values import last_wins
from entityflow.operators.numbering import number_rows
from entityflow.operators.scripts import NUMBER_TYPES, STRING_TYPES
from entityflow.sources.metadata import LOOKUP_TYPES, OPTION_TYPES, retrievable

WHOLE_TYPES = ("Integer", "BigInt", *OPTION_TYPES)


def _quoted(text: Column) -> Column:
    """``text`` as a JSON string."""
    listed = F.to_json(F.array(text))
    return F.substr(listed, F.lit(2), F.length(listed) - 2)


def _json_number(text: Column) -> Column:
    """A decimal number's text in the form JSON asks for: no plus sign, no spare zeros in front, digits around the point."""
    for pattern, instead in ((r"^\+", ""), (r"^(-?)0+(?=[0-9])", "$1"), (r"^(-?)\.", "$10."), (r"\.$", "")):
        text = F.regexp_replace(text, pattern, instead)
    return text


def _converts(types: list[tuple[str, int | None]]) -> Column:
    """Whether ``text`` converts to the column of its attribute's ``type`` and ``precision``."""
    out = F.lit(False)
    for kind, precision in types:
        of_kind = (F.col("type") == kind) & F.col("precision").eqNullSafe(F.lit(precision))
        out = F.when(of_kind, convert(F.col("text"), kind, precision).isNotNull()).otherwise(out)
    return out


def _json_value() -> Column:
    kind, text = F.col("type"), F.col("text")
    zoned = F.when(text.rlike(INSTANT_TEXT), text).otherwise(F.concat(text, F.lit("Z")))
    return (
        F.when(kind.isin(*LOOKUP_TYPES), F.concat(F.lit('{"id":'), _quoted(F.col("written")), F.lit(',"target":'), _quoted(F.col("target")), F.lit("}")))
        .when(kind.isin(*WHOLE_TYPES, *NUMBER_TYPES), _json_number(text))
        .when(kind == "Boolean", text)
        .when(kind == "DateTime", _quoted(zoned))
        .otherwise(_quoted(text))
    )


def seed_commands(records: DataFrame, attributes: DataFrame) -> DataFrame:
    """One create per record, and one update per record that refers to another of them.

    ``records`` has one row per (``entity``, ``record_id``) with its ``attributes``; ``attributes`` are the
    catalog's for the org. Columns: ``action``, ``entity``, ``record_id``, ``seq`` (creates first), ``attributes``
    (texts as written, a link as ``$`` and the refid) and ``command``, the JSON command.
    """
    known = retrievable(attributes).where(~F.coalesce("is_primary_id", F.lit(False)) & F.col("type").isin(*STRING_TYPES, *WHOLE_TYPES, *NUMBER_TYPES, "Boolean", "DateTime", *LOOKUP_TYPES))
    known = known.select("entity", F.col("attribute").alias("key"), "type", "precision")
    types = [(r["type"], r["precision"]) for r in known.select("type", "precision").distinct().collect()]
    key = ["entity", "record_id"]
    entries = records.select(*key, F.explode(last_wins(F.col("attributes"))).alias("e")).where("e.kind <> 'unset' and e.text is not null")
    entries = entries.select(*key, "e.key", "e.text", "e.target").join(known, ["entity", "key"])
    lookup = F.col("type").isin(*LOOKUP_TYPES)
    entries = entries.where(F.when(lookup, F.col("target").isNotNull()).otherwise(_converts(types)))
    seeds = records.select(F.col("entity").alias("target"), F.col("record_id").alias("text"), F.lit(True).alias("seed"))
    links = entries.where(lookup).join(seeds, ["target", "text"], "left")
    plain = entries.where(~lookup).withColumn("seed", F.lit(None).cast("boolean"))
    refid = F.concat(F.lit("$"), "target", F.lit(":"), "text")
    told = plain.unionByName(links).withColumn("written", F.when(F.col("seed"), refid).otherwise(F.col("text")))
    value = F.struct("key", "written", F.concat(_quoted(F.col("key")), F.lit(":"), _json_value()).alias("json"))
    written = told.select(*key, F.when(F.col("seed"), "update").otherwise("create").alias("action"), value.alias("value"))
    # a record without any value is created all the same
    bare = records.select(*key, F.lit("create").alias("action"), F.lit(None).cast(written.schema["value"].dataType).alias("value"))
    commands = written.unionByName(bare).groupBy("action", *key).agg(F.sort_array(F.collect_list("value")).alias("values"))
    named = F.concat("entity", F.lit(":"), "record_id")
    name = F.when(F.col("action") == "create", F.concat(F.lit('"refid":'), _quoted(named))).otherwise(F.concat(F.lit('"id":'), _quoted(F.concat(F.lit("$"), named))))
    command = F.concat(
        F.lit('{"action":"'), "action", F.lit('","entity":'), _quoted(F.col("entity")), F.lit(","), name,
        F.lit(',"attributes":{'), F.array_join("values.json", ","), F.lit("}}"),
    )
    finished = commands.select("action", *key, F.map_from_arrays("values.key", "values.written").alias("attributes"), command.alias("command"))
    return number_rows(finished, [F.col("action"), F.col("entity"), F.col("record_id")], start=1, name="seq")
