"""Parsing of change-script commands (JSON objects, one per landed line).

Spark's JSON readers normalise numbers (``1.50`` becomes ``1.5``) while attribute
values must keep their JSON text exactly as written, so commands are parsed by an
Arrow-batched pandas UDF. It is a per-row helper only: validation, resolution and
replay are Spark jobs over its output.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Ship this module's code with the UDF, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_SCHEMA = (
    "struct<key:string,json:string,jtype:string,text:string,obj_id:string,obj_target:string,integral:boolean>"
)
COMMAND_SCHEMA = (
    "struct<parsed:boolean,action:string,entity:string,id:string,refid:string,description:string,"
    f"ignore:boolean,has_attributes:boolean,attributes:array<{ENTRY_SCHEMA}>,context:string>"
)

_SURROGATE = re.compile(r"\\u[dD][89a-fA-F]")
_INTEGRAL = re.compile(r"-?(0|[1-9][0-9]*)\Z")


class _Number(str):
    """A JSON number kept as the text it was written with."""


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _decoder() -> json.JSONDecoder:
    return json.JSONDecoder(parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant)


def compact(value) -> str:
    """Compact JSON text: no insignificant whitespace, non-ASCII kept, numbers as written."""
    if value is None:
        return "null"
    if value is True:
        return "true"
    if value is False:
        return "false"
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, str):
        return json.dumps(value, ensure_ascii=False)
    if isinstance(value, list):
        return "[" + ",".join(compact(v) for v in value) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + compact(v) for k, v in value.items()) + "}"


def json_type(value) -> str:
    if value is None:
        return "null"
    if value is True or value is False:
        return "boolean"
    if isinstance(value, _Number):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def _entry(key: str, value) -> dict:
    t = json_type(value)
    text = None
    if t == "string" or t == "number":
        text = str(value)
    elif t == "boolean":
        text = "true" if value else "false"
    obj_id = obj_target = None
    if t == "object":
        if isinstance(value.get("id"), str) and not isinstance(value.get("id"), _Number):
            obj_id = value["id"]
        if isinstance(value.get("target"), str) and not isinstance(value.get("target"), _Number):
            obj_target = value["target"]
    return {
        "key": key,
        "json": compact(value),
        "jtype": t,
        "text": text,
        "obj_id": obj_id,
        "obj_target": obj_target,
        "integral": bool(t == "number" and _INTEGRAL.match(str(value))),
    }


def _plain_string(v) -> bool:
    return isinstance(v, str) and not isinstance(v, _Number)


def _writable(value):
    """The value with U+FFFD for halves of surrogate pairs, which no UTF-8 text can hold."""
    if isinstance(value, _Number):
        return value
    if isinstance(value, str):
        return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    if isinstance(value, list):
        return [_writable(v) for v in value]
    if isinstance(value, dict):
        return {_writable(k): _writable(v) for k, v in value.items()}
    return value


def parse_command(text: str | None, decoder: json.JSONDecoder | None = None) -> dict:
    """One command line → its normalised fields (``parsed`` false when not a JSON object)."""
    empty = {
        "parsed": False, "action": None, "entity": None, "id": None, "refid": None, "description": None,
        "ignore": False, "has_attributes": False, "attributes": None, "context": None,
    }
    if text is None:
        return empty
    try:
        obj = (decoder or _decoder()).decode(text)
    except (ValueError, RecursionError):
        return empty
    if not isinstance(obj, dict):
        return empty
    if _SURROGATE.search(text):
        obj = _writable(obj)
    action = obj.get("action")
    entity = obj.get("entity")
    attrs = obj.get("attributes")
    ctx = obj.get("context")
    ignore = obj.get("ignore")
    return {
        "parsed": True,
        "action": action.strip().lower() if _plain_string(action) else None,
        "entity": entity.strip() if _plain_string(entity) else None,
        "id": obj.get("id") if _plain_string(obj.get("id")) else None,
        "refid": obj.get("refid") if _plain_string(obj.get("refid")) else None,
        "description": obj.get("description") if _plain_string(obj.get("description")) else None,
        "ignore": ignore if isinstance(ignore, bool) else False,
        "has_attributes": isinstance(attrs, dict),
        "attributes": [_entry(k, v) for k, v in attrs.items()] if isinstance(attrs, dict) else None,
        "context": compact(ctx) if isinstance(ctx, dict) else None,
    }


_FIELDS = [
    "parsed", "action", "entity", "id", "refid", "description", "ignore", "has_attributes", "attributes", "context",
]


def _parse_batch(commands: pd.Series) -> pd.DataFrame:
    decoder = _decoder()
    return pd.DataFrame([parse_command(t, decoder) for t in commands], columns=_FIELDS)


def parse_commands(command: Column) -> Column:
    """The parsed command struct of a JSON command text column (Arrow batches)."""
    return pandas_udf(_parse_batch, COMMAND_SCHEMA)(command)
