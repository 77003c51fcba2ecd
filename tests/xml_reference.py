"""Plain-Python decoders used by the tests as brute-force references for the Spark jobs.

They read the same landed documents with ``xml.etree.ElementTree`` one by one, which
is only practical for the small test tables.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET


def local(tag: str) -> str:
    return tag.split("}")[-1].split(":")[-1]


def child(el, name):
    if el is None:
        return None
    for c in el:
        if local(c.tag) == name:
            return c
    return None


def children(el, name):
    if el is None:
        return []
    return [c for c in el if local(c.tag) == name]


def text(el, name):
    c = child(el, name)
    if c is None:
        return None
    return c.text or ""


def parse(xml: str):
    """Parse a document; None when it is not well-formed."""
    if xml is None or xml.strip() == "":
        return None
    try:
        return ET.fromstring(xml)
    except ET.ParseError:
        return None


def bool_text(t):
    if t is None:
        return None
    t = t.strip().lower()
    return True if t in ("true", "1") else False if t in ("false", "0") else None


def to_int(t):
    if t is None:
        return None
    try:
        return int(t.strip())
    except ValueError:
        return None


def to_float(t):
    if t is None:
        return None
    try:
        return float(t.strip())
    except ValueError:
        return None


def current_docs(rows):
    """rows: iterable of (org, retrieved_at, xml) → {(org, entity): root} of latest docs."""
    best = {}
    for org, at, xml in set(rows):
        root = parse(xml)
        if root is None:
            continue
        ent = text(root, "LogicalName")
        key = (org, ent)
        if key not in best or (at, _neg(xml)) > (best[key][0], _neg(best[key][1])):
            best[key] = (at, xml, root)
    return {k: v[2] for k, v in best.items()}


def _neg(s):
    return tuple(-ord(ch) for ch in s)


def catalog_attributes(docs):
    out = []
    for (org, ent), root in docs.items():
        for a in children(child(root, "Attributes"), "AttributeMetadata"):
            typ = text(a, "AttributeType")
            of = text(a, "AttributeOf")
            minlen = text(a, "MinLength")
            targets = child(a, "Targets")
            out.append(
                dict(
                    org=org,
                    entity=ent,
                    attribute=text(a, "LogicalName"),
                    schema_name=text(a, "SchemaName"),
                    type=typ,
                    valid_for_read=bool_text(text(a, "IsValidForRead")),
                    is_primary_id=bool_text(text(a, "IsPrimaryId")),
                    is_logical=bool_text(text(a, "IsLogical")),
                    attribute_of=None if of is None or of.strip() == "" else of,
                    column_number=to_int(text(a, "ColumnNumber")) if text(a, "ColumnNumber") is not None else -1,
                    metadata_id=text(a, "MetadataId"),
                    format=text(a, "Format"),
                    max_length=to_int(text(a, "MaxLength")),
                    min_length=to_int(minlen) if minlen is not None else (0 if typ in ("String", "Memo") else None),
                    precision=to_int(text(a, "Precision")),
                    min_value=to_float(text(a, "MinValue")),
                    max_value=to_float(text(a, "MaxValue")),
                    targets=[s.text or "" for s in children(targets, "string")],
                )
            )
    return out


def catalog_options(docs):
    out = []
    for (org, ent), root in docs.items():
        for a in children(child(root, "Attributes"), "AttributeMetadata"):
            if text(a, "AttributeType") not in ("Picklist", "State", "Status"):
                continue
            os_ = child(a, "OptionSet")
            for i, o in enumerate(children(child(os_, "Options"), "OptionMetadata")):
                lab = child(child(child(o, "Label"), "UserLocalizedLabel"), "Label")
                out.append(
                    dict(
                        org=org,
                        entity=ent,
                        attribute=text(a, "LogicalName"),
                        set_name=text(os_, "Name"),
                        is_global=bool_text(text(os_, "IsGlobal")),
                        position=i,
                        code=to_int(text(o, "Value")),
                        label=None if lab is None else (lab.text or ""),
                    )
                )
    return out


def catalog_relationships(docs):
    kinds = {
        "OneToManyRelationships": "one_to_many",
        "ManyToOneRelationships": "many_to_one",
        "ManyToManyRelationships": "many_to_many",
    }
    out = []
    for (org, ent), root in docs.items():
        for wrapper in root:
            kind = kinds.get(local(wrapper.tag))
            if kind is None:
                continue
            for r in wrapper:
                def f(n):
                    v = text(r, n)
                    return "" if v is None else v

                out.append(
                    dict(
                        org=org,
                        entity=ent,
                        kind=kind,
                        schema_name=f("SchemaName"),
                        referenced_entity=f("ReferencedEntity"),
                        referenced_attribute=f("ReferencedAttribute"),
                        referencing_entity=f("ReferencingEntity"),
                        referencing_attribute=f("ReferencingAttribute"),
                        referenced_nav=f("ReferencedEntityNavigationPropertyName"),
                        referencing_nav=f("ReferencingEntityNavigationPropertyName"),
                    )
                )
    return out


def route_page(xml, http_status):
    """(status, error_code, message) of one landed response, by the documented rules."""
    root = parse(xml)
    if root is None:
        return "malformed", None, None
    body = child(root, "Body")
    header = child(root, "Header")
    fault = child(body, "Fault")
    if fault is not None:
        detail = child(child(fault, "Detail"), "OrganizationServiceFault")
        if detail is not None:
            return "fault", to_int(text(detail, "ErrorCode")), text(detail, "Message")
        reason = child(fault, "Reason")
        t = child(reason, "Text")
        msg = (t.text or "") if t is not None else (reason.text or "" if reason is not None else None)
        return "fault", -1, msg.strip() if msg is not None else None
    if http_status is None or not (200 <= http_status <= 299):
        return "http_error", http_status, None
    result = child(child(body, "RetrieveMultipleResponse"), "RetrieveMultipleResult")
    if (
        child(header, "Action") is None
        or child(header, "RelatesTo") is None
        or child(result, "EntityName") is None
        or child(result, "MoreRecords") is None
    ):
        return "wrong_shape", None, None
    return "ok", None, None


def _value(v):
    if v is None:
        return {"kind": "typed", "text": "", "type": "", "target": None}
    typ = None
    nil = None
    for k, val in v.attrib.items():
        if local(k) == "type":
            typ = val
        if local(k) == "nil":
            nil = val
    typ = "" if typ is None else typ.split(":", 1)[1] if ":" in typ else typ
    if child(v, "Value") is not None:
        return {"kind": "option", "text": text(v, "Value"), "type": typ, "target": None}
    if child(v, "Id") is not None and child(v, "LogicalName") is not None:
        return {"kind": "reference", "text": text(v, "Id"), "type": typ, "target": text(v, "LogicalName")}
    if nil is not None and nil.strip().lower() in ("true", "1"):
        return {"kind": "unset", "text": "", "type": typ, "target": None}
    return {"kind": "typed", "text": v.text or "", "type": typ, "target": None}


def decode_pages(rows, primary_ids):
    """rows: dicts of response_pages; primary_ids: {(org, entity): primary id attribute}."""
    best = {}
    for r in rows:
        status, _, _ = route_page(r["xml"], r["http_status"])
        if status != "ok":
            continue
        key = (r["org"], r["entity"], r["shard"], r["page_no"])
        rank = (r["fetched_at"], _neg(r["message_id"]))
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    out = []
    for key, (_, r) in best.items():
        root = parse(r["xml"])
        result = child(child(child(root, "Body"), "RetrieveMultipleResponse"), "RetrieveMultipleResult")
        for pos, e in enumerate(children(child(result, "Entities"), "Entity")):
            attrs = {}
            for kv in children(child(e, "Attributes"), "KeyValuePairOfstringanyType"):
                k = text(kv, "key")
                if k is not None:
                    attrs[k] = _value(child(kv, "value"))
            formatted = {}
            for kv in children(child(e, "FormattedValues"), "KeyValuePairOfstringstring"):
                k = text(kv, "key")
                if k is not None:
                    formatted[k] = text(kv, "value")
            pk = primary_ids.get((r["org"], r["entity"]), r["entity"] + "id")
            out.append(
                dict(
                    org=key[0], entity=key[1], shard=key[2], page_no=key[3], position=pos,
                    record_id=attrs[pk]["text"] if pk in attrs else None,
                    attrs=attrs, formatted=formatted,
                )
            )
    return out
