"""Plain Python reading of typed columns: what feeds each, and what a text converts to."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, localcontext

TEXTS = {"String", "Memo", "EntityName", "Uniqueidentifier", "ManagedProperty", "PartyList", "CalendarRules"}
LOOKUPS = {"Lookup", "Customer", "Owner"}
OPTIONS = {"Picklist", "State", "Status"}


def convert(text, kind, precision):
    """The typed value of ``text``; None when it does not convert."""
    if text is None or kind in TEXTS or kind in LOOKUPS:
        return text
    if kind in OPTIONS or kind in ("Integer", "BigInt"):
        bits = 63 if kind == "BigInt" else 31
        if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**bits) <= int(text) < 2**bits:
            return int(text)
        return None
    if kind in ("Money", "Decimal", "Double"):
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text):
            return None
        if kind == "Double":
            return float(text)
        scale, digits = (4, 19) if kind == "Money" else (10 if precision is None else precision, 38)
        with localcontext() as context:
            context.prec = 100
            value = Decimal(text).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
        return value if abs(value) < Decimal(10) ** (digits - scale) else None
    if kind == "Boolean":
        return {"true": True, "false": False}.get(text)
    if kind == "DateTime":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?", text):
            return None
        try:
            moment = dt.datetime.fromisoformat(text)
        except ValueError:
            return None
        return moment if moment.tzinfo is None else moment.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return None


def columns(attributes, values, displays, literal_targets=False):
    """{column: (text, value)} of one record; ``values`` and ``displays`` by attribute name."""
    out = {}
    for a in attributes:
        kind, name = a["type"], a["attribute"]
        if not a["valid_for_read"] or a["is_logical"] or kind == "Virtual":
            continue
        entry = values.get(name)
        if entry is not None and entry["kind"] == "unset":
            entry = None
        text = entry and entry["text"]
        out[name] = (text, convert(text, kind, a["precision"]))
        if kind in LOOKUPS:
            target = entry["target"] if entry and entry["kind"] == "reference" else None
            if literal_targets and len(a["targets"] or []) == 1:
                target = a["targets"][0]
            out[f"{name}_target"] = (target, target)
        if kind in OPTIONS:
            out[f"{name}_label"] = (displays.get(name),) * 2
    return out
