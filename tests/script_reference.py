"""A plain-Python, command-by-command replay of change scripts, used by the tests as a
brute-force reference for the Spark jobs (practical only for small tables)."""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict

LOOKUPS = ("Lookup", "Customer", "Owner")
OPTIONS = ("Picklist", "State", "Status")
STRINGS = ("String", "Memo", "EntityName", "Uniqueidentifier")
NUMBERS = ("Double", "Decimal", "Money")
INSTANT = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})$")


NUMBER = re.compile(r"""("(?:[^"\\]|\\.)*")|(-?[0-9][0-9.eE+-]*)""")


def _refuse(name):
    raise ValueError(name)


def _compact(value):
    """JSON text without insignificant white space, numbers as written."""
    text = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return re.sub(r'"\\u0000([^"]*)"', r"\1", text)


def _string(value):
    """The value if it is a string (numbers carry a zero character in front)."""
    return value if isinstance(value, str) and not value.startswith("\0") else None


def parse_command(text):
    """A command's fields; numbers are marked in the text before it is read, so that they stay as written."""
    nothing = dict.fromkeys(["action", "entity", "id", "refid", "description", "attributes", "context"])
    try:
        json.loads(text, parse_constant=_refuse)
        command = json.loads(NUMBER.sub(lambda m: m[1] or f'"\\u0000{m[2]}"', text))
    except (TypeError, ValueError):
        command = None
    if not isinstance(command, dict):
        return {**nothing, "parsed": False, "ignore": False, "has_attributes": False}
    fields = {name: _string(command.get(name)) for name in nothing}
    if fields["action"] is not None:
        fields["action"] = fields["action"].strip().lower()
    if fields["entity"] is not None:
        fields["entity"] = fields["entity"].strip()
    attributes, context = command.get("attributes"), command.get("context")
    entries = []
    for key, value in attributes.items() if isinstance(attributes, dict) else ():
        number = isinstance(value, str) and value.startswith("\0")
        kind = "number" if number else {type(None): "null", bool: "boolean", str: "string", list: "array", dict: "object"}[type(value)]
        told = {"number": lambda v: v[1:], "string": str, "boolean": lambda v: str(v).lower()}.get(kind, lambda v: None)(value)
        entries.append(
            {
                "key": key,
                "json": _compact(value),
                "jtype": kind,
                "text": told,
                "obj_id": _string(value.get("id")) if kind == "object" else None,
                "obj_target": _string(value.get("target")) if kind == "object" else None,
                "integral": number and told.lstrip("-").isdigit(),
            }
        )
    return fields | {
        "parsed": True,
        "ignore": command.get("ignore") is True,
        "has_attributes": isinstance(attributes, dict),
        "attributes": entries if isinstance(attributes, dict) else None,
        "context": _compact(context) if isinstance(context, dict) else None,
    }


def create_id(script_id, seq):
    h = hashlib.md5(f"{script_id}:{seq}".encode()).hexdigest()
    return f"{h[0:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:32]}"


class Catalog:
    def __init__(self, attributes, options):
        """attributes: rows with entity, attribute, type, targets; options: entity,
        attribute, position, code, label (one org)."""
        self.entities = {a["entity"] for a in attributes}
        self.attrs = {(a["entity"], a["attribute"]): a for a in attributes}
        self.first = {}
        self.labels = defaultdict(list)
        for o in sorted(options, key=lambda o: o["position"]):
            key = (o["entity"], o["attribute"], o["label"])
            self.first.setdefault(key, o["code"])
            self.labels[(o["entity"], o["attribute"])].append(o["label"])


def lookup(entry, attr):
    targets = attr["targets"] or []
    only = targets[0] if len(targets) == 1 else None
    t = entry["jtype"]
    if t == "null":
        return "clear", None, None
    if t == "string":
        return ("ok", entry["text"], only) if only else ("error", None, None)
    if t == "object" and entry["obj_id"] is not None:
        target = entry["obj_target"] or only
        return ("ok", entry["obj_id"], target) if target else ("error", None, None)
    return "error", None, None


def fits(text, bits):
    return -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)


def valid(entry, attr, cat, entity):
    t, typ, text = entry["jtype"], attr["type"], entry["text"]
    if t == "null":
        return True
    if typ in STRINGS:
        return t == "string"
    if typ == "Integer":
        return entry["integral"] and fits(text, 32)
    if typ == "BigInt":
        return entry["integral"] and fits(text, 64)
    if typ in NUMBERS:
        return t == "number"
    if typ == "Boolean":
        return t == "boolean"
    if typ == "DateTime":
        return t == "string" and bool(INSTANT.match(text))
    if typ in OPTIONS:
        if entry["integral"] and fits(text, 32):
            return True
        return t == "string" and (entity, entry["key"], text) in cat.first
    if typ in LOOKUPS:
        return lookup(entry, attr)[0] == "ok"
    return False


def validate(lines, cat):
    """lines: (script_id, seq, command). Returns {(script_id, seq): dict} with the
    parsed command, outcome, reason and script_valid."""
    out = {}
    for sid, seq, text in lines:
        c = parse_command(text)
        c.update(script_id=sid, seq=seq)
        catalogued = c["parsed"] and c["entity"] in cat.entities and c["has_attributes"]
        unknown = invalid = False
        if catalogued:
            for e in c["attributes"]:
                a = cat.attrs.get((c["entity"], e["key"]))
                if a is None:
                    unknown = True
                elif not valid(e, a, cat, c["entity"]):
                    invalid = True
        act = c["action"]
        if not c["parsed"]:
            res = ("error", "bad_json")
        elif c["ignore"]:
            res = ("ignored", None)
        elif unknown:
            res = ("error", "unknown_attribute")
        elif invalid:
            res = ("error", "invalid_value")
        elif act is None:
            res = ("error", "no_action")
        elif act not in ("create", "update", "delete", "callback"):
            res = ("skipped", None)
        elif act == "callback":
            res = ("ok", None)
        elif c["entity"] is None or c["entity"] not in cat.entities:
            res = ("error", "unknown_entity")
        elif act in ("update", "delete") and c["id"] is None:
            res = ("error", "no_id")
        elif act in ("create", "update") and not c["has_attributes"]:
            res = ("error", "no_attributes")
        else:
            res = ("ok", None)
        c["outcome"], c["reason"] = res
        out[(sid, seq)] = c
    bad = {k[0] for k, c in out.items() if c["outcome"] == "error"}
    for k, c in out.items():
        c["script_valid"] = k[0] not in bad
    return out


def resolve_script(cmds, cat):
    """Resolve ids of one script's running commands (in seq order). Returns
    ({seq: resolved id}, {(seq, attribute): resolved lookup id}, rows)."""
    names = {}
    ids, lookups, rows = {}, {}, []

    def res(v):
        if v is not None and v.startswith("$") and v[1:] in names:
            return names[v[1:]]
        return v

    for c in cmds:
        seq = c["seq"]
        if c["id"] is not None:
            r = res(c["id"])
            rows.append((c["script_id"], seq, "id", c["id"], r))
            ids[seq] = r
        if c["parsed"] and c["entity"] in cat.entities and c["has_attributes"]:
            for e in c["attributes"]:
                a = cat.attrs.get((c["entity"], e["key"]))
                if a is not None and a["type"] in LOOKUPS:
                    st, lid, _ = lookup(e, a)
                    if st == "ok":
                        r = res(lid)
                        rows.append((c["script_id"], seq, e["key"], lid, r))
                        lookups[(seq, e["key"])] = r
        if c["action"] == "create":
            cid = create_id(c["script_id"], seq)
            ids[seq] = cid
            if c["refid"] is not None:
                names[c["refid"]] = cid
            names["lastcreatedid"] = cid
        elif c["action"] == "update":
            names["lastupdatedid"] = ids.get(seq)
        elif c["action"] == "delete":
            names["lastdeletedid"] = ids.get(seq)
    return ids, lookups, rows


def value_text(e, a, c, lookups, cat):
    if e["jtype"] == "null":
        return None
    if a["type"] in LOOKUPS:
        return lookups.get((c["seq"], e["key"]))
    if a["type"] in OPTIONS and e["jtype"] == "string":
        return str(cat.first[(c["entity"], e["key"], e["text"])])
    return e["text"]


def replay(validated, cat, base, stop_on_failure=True, valid_only=True):
    """Run commands in (script_id, seq) order. base: {(entity, id): {attr: text}}.

    Returns (final {(entity, id): attrs or None}, touched set, statuses
    {(script_id, seq): (status, id)}, stops {script_id: seq}, applied {script_id: n})."""
    scripts = defaultdict(list)
    for k in sorted(validated):
        c = validated[k]
        if c["outcome"] == "ok" and (c["script_valid"] or not valid_only):
            scripts[k[0]].append(c)
    live = {k: True for k in base}
    attrs = {k: dict(v) for k, v in base.items()}
    touched = set()
    statuses, stops, applied = {}, {}, defaultdict(int)
    for sid in sorted(scripts):
        cmds = scripts[sid]
        ids, lookups, _ = resolve_script(cmds, cat)
        for c in cmds:
            act = c["action"]
            if act == "callback":
                continue
            rid = ids.get(c["seq"])
            key = (c["entity"], rid)
            is_live = live.get(key, False)
            if act in ("update", "delete") and not is_live:
                statuses[(sid, c["seq"])] = ("failed", rid)
                if stop_on_failure:
                    stops[sid] = c["seq"]
                    break
                continue
            statuses[(sid, c["seq"])] = ("applied", rid)
            applied[sid] += 1
            touched.add(key)
            if act == "delete":
                live[key] = False
                continue
            live[key] = True
            cur = attrs.setdefault(key, {})
            for e in c["attributes"] or []:
                a = cat.attrs[(c["entity"], e["key"])]
                cur[e["key"]] = value_text(e, a, c, lookups, cat)
    final = {k: (attrs.get(k) if live.get(k) else None) for k in touched}
    return final, touched, statuses, stops, applied
