"""Change scripts as Spark jobs: parsing, validation, id resolution and ordered replay.

Scripts are ordered command logs ``(script_id, seq)``. Nothing here loops over
commands on the driver:

* values are checked by joins to the (broadcast, metadata-sized) catalog;
* ``$name`` ids are resolved by as-of lookups of earlier definitions, and chains of
  ``$lastupdatedid`` / ``$lastdeletedid`` by pointer jumping (log-many rounds);
* replay computes liveness with an as-of lookup of each record's previous create or
  delete in the global order, and attribute values with ``max_by`` per attribute.
  One look at all commands finds where each script would stop if all others ran whole.
  Only scripts that share created or deleted records with one that stopped are judged
  again: each group of them in order, in one pass.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityflow.functions.casts import INSTANT_TEXT
from entityflow.functions.commands import parse_commands
from entityflow.functions.values import last_wins
from entityflow.operators.asof import last_before
from entityflow.operators.components import component_roots
from entityflow.operators.numbering import number_rows
from entityflow.session import cut_lineage
from entityflow.sources.metadata import LOOKUP_TYPES, OPTION_TYPES, Catalog

ACTIONS = ("create", "update", "delete", "callback")
CHANGES = ("create", "update", "delete")
STRING_TYPES = ("String", "Memo", "EntityName", "Uniqueidentifier")
NUMBER_TYPES = ("Double", "Decimal", "Money")
BUILTIN_NAMES = {"lastupdatedid": "update", "lastdeletedid": "delete"}
KEY = ["script_id", "seq"]


# ------------------------------------------------------------------ parsing


def parsed_commands(script_lines: DataFrame) -> DataFrame:
    """One row per script line (copies once) with the parsed command fields."""
    lines = script_lines.dropDuplicates(KEY)
    p = parse_commands(F.col("command"))
    return lines.select("script_id", "seq", p.alias("c")).select("script_id", "seq", "c.*")


def read_commands(parsed: DataFrame) -> DataFrame:
    """The public shape of parsed commands: attributes as a map of compact JSON texts."""
    attrs = F.when(
        F.col("attributes").isNotNull(),
        F.map_from_entries(F.transform("attributes", lambda e: F.struct(e.getField("key"), e.getField("json")))),
    )
    return parsed.select(
        "script_id", "seq", "parsed", "action", "entity", "id", "refid", "description", "ignore",
        attrs.alias("attributes"), "context",
    )


# ------------------------------------------------------------------ catalog views


@dataclass
class ScriptCatalog:
    """The catalog of the org that scripts write to, in the shapes the checks join to."""

    entities: DataFrame  # (entity)
    attributes: DataFrame  # (entity, attribute, type, targets)
    first_labels: DataFrame  # (entity, attribute, label, code)
    choices: DataFrame  # (entity, attribute, choices)

    @classmethod
    def of(cls, catalog: Catalog, org: str) -> "ScriptCatalog":
        ents = catalog.entities.where(F.col("org") == org).select("entity")
        attrs = catalog.attributes.where(F.col("org") == org).select("entity", "attribute", "type", "targets")
        opts = catalog.options.where(F.col("org") == org)
        first = opts.groupBy("entity", "attribute", "label").agg(F.min_by("code", "position").alias("code"))
        choices = opts.groupBy("entity", "attribute").agg(
            F.array_join(
                F.transform(F.sort_array(F.collect_list(F.struct("position", "label"))), lambda s: s.getField("label")),
                ",",
            ).alias("choices")
        )
        return cls(
            ents,
            attrs,
            first,
            choices,
        )


def _attribute_entries(parsed: DataFrame, cat: ScriptCatalog) -> DataFrame:
    """One row per attributes entry of commands whose entity is in the catalog, with the
    attribute's type and targets (null type: unknown attribute)."""
    cmds = parsed.where(F.col("parsed") & F.col("has_attributes")).join(cat.entities, "entity", "left_semi")
    entries = cmds.select(*KEY, "entity", F.explode("attributes").alias("e"))
    # the parser keeps one entry per key (the last value of a repeated key)
    entries = entries.select(*KEY, "entity", "e.*").withColumnRenamed("key", "attribute")
    return entries.join(cat.attributes, ["entity", "attribute"], "left")


def _lookup_fields(n_targets: Column, targets: Column) -> tuple[Column, Column, Column]:
    """(status, id, target) of a lookup value entry."""
    only = F.when(n_targets == 1, targets[0])
    jt = F.col("jtype")
    status = (
        F.when(jt == "null", "clear")
        .when((jt == "string") & (n_targets == 1), "ok")
        .when((jt == "object") & F.col("obj_id").isNotNull() & (F.col("obj_target").isNotNull() | (n_targets == 1)), "ok")
        .otherwise("error")
    )
    lid = F.when(status == "ok", F.when(jt == "string", F.col("text")).otherwise(F.col("obj_id")))
    target = F.when(status == "ok", F.when(jt == "object", F.coalesce(F.col("obj_target"), only)).otherwise(only))
    return status, lid, target


def value_checks(parsed: DataFrame, cat: ScriptCatalog) -> DataFrame:
    """Every attribute entry of catalogued commands with its checks.

    Columns: script_id, seq, entity, attribute, type, known, jtype, json, text,
    lookup_status, lookup_id, lookup_target, code, choices, valid.
    """
    e = _attribute_entries(parsed, cat)
    n_targets = F.coalesce(F.size("targets"), F.lit(0))
    status, lid, target = _lookup_fields(n_targets, F.col("targets"))
    e = e.withColumn("known", F.col("type").isNotNull())
    e = e.withColumn("lookup_status", F.when(F.col("type").isin(*LOOKUP_TYPES), status))
    e = e.withColumn("lookup_id", F.when(F.col("type").isin(*LOOKUP_TYPES), lid))
    e = e.withColumn("lookup_target", F.when(F.col("type").isin(*LOOKUP_TYPES), target))
    labels = cat.first_labels.select(
        F.col("entity").alias("_le"), F.col("attribute").alias("_la"), F.col("label").alias("_label"), F.col("code").alias("_code")
    )
    is_label = (F.col("jtype") == "string") & F.col("type").isin(*OPTION_TYPES)
    cond = (F.col("entity") == F.col("_le")) & (F.col("attribute") == F.col("_la")) & (F.col("text") == F.col("_label")) & is_label
    e = e.join(labels, cond, "left").drop("_le", "_la")
    e = e.join(cat.choices, ["entity", "attribute"], "left")
    e = e.withColumn("code", F.when(is_label, F.col("_code"))).withColumn(
        "choices", F.when(is_label & F.col("_code").isNull(), F.col("choices"))
    )
    jt, typ, text = F.col("jtype"), F.col("type"), F.col("text")
    integral = F.col("integral")
    valid = (
        F.when(jt == "null", True)
        .when(typ.isin(*STRING_TYPES), jt == "string")
        .when(typ == "Integer", integral & text.try_cast("int").isNotNull())
        .when(typ == "BigInt", integral & text.try_cast("bigint").isNotNull())
        .when(typ.isin(*NUMBER_TYPES), jt == "number")
        .when(typ == "Boolean", jt == "boolean")
        .when(typ == "DateTime", (jt == "string") & text.rlike(INSTANT_TEXT) & text.try_cast("timestamp").isNotNull())
        .when(
            typ.isin(*OPTION_TYPES),
            (integral & text.try_cast("int").isNotNull()) | (is_label & F.col("_code").isNotNull()),
        )
        .when(typ.isin(*LOOKUP_TYPES), F.col("lookup_status") == "ok")
        .otherwise(False)
    )
    e = e.withColumn("valid", F.coalesce(valid, F.lit(False)))
    return e.drop("_label", "_code")


# ------------------------------------------------------------------ validation


def validate(parsed: DataFrame, checks: DataFrame, cat: ScriptCatalog) -> DataFrame:
    """Outcome per command (first matching rule) and whether its script may run.

    Columns: script_id, seq, outcome, reason, script_valid, plus the parsed fields.
    """
    flags = checks.groupBy(*KEY).agg(
        F.max(~F.col("known")).alias("_unknown"),
        F.max(F.col("known") & ~F.col("valid")).alias("_invalid"),
    )
    known = cat.entities.select(F.col("entity").alias("_known_entity"))
    df = parsed.join(flags, KEY, "left").join(known, F.col("entity") == F.col("_known_entity"), "left")
    action = F.col("action")
    error = (
        F.when(~F.col("parsed"), "bad_json")
        .when(F.col("ignore"), None)
        .when(F.coalesce(F.col("_unknown"), F.lit(False)), "unknown_attribute")
        .when(F.coalesce(F.col("_invalid"), F.lit(False)), "invalid_value")
        .when(action.isNull(), "no_action")
        .when(~action.isin(*ACTIONS), None)
        .when(action == "callback", None)
        .when(F.col("_known_entity").isNull(), "unknown_entity")
        .when(action.isin("update", "delete") & F.col("id").isNull(), "no_id")
        .when(action.isin("create", "update") & ~F.col("has_attributes"), "no_attributes")
    )
    outcome = (
        F.when(error.isNotNull(), "error")
        .when(F.col("ignore"), "ignored")
        .when(~action.isin(*ACTIONS), "skipped")
        .otherwise("ok")
    )
    df = df.withColumn("reason", error).withColumn("outcome", outcome).drop("_unknown", "_invalid", "_known_entity")
    bad = df.groupBy("script_id").agg(F.max(F.col("outcome") == "error").alias("_bad"))
    return df.join(bad, "script_id").withColumn("script_valid", ~F.col("_bad")).drop("_bad")


# ------------------------------------------------------------------ id resolution


def create_id(script_id: Column, seq: Column) -> Column:
    """Deterministic id of a create: MD5 of '<script_id>:<seq>' as a lower-case GUID."""
    h = F.md5(F.concat(script_id, F.lit(":"), seq.cast("string")))
    return F.concat_ws("-", h.substr(1, 8), h.substr(9, 4), h.substr(13, 4), h.substr(17, 4), h.substr(21, 12))


def resolve(commands: DataFrame, checks: DataFrame) -> DataFrame:
    """Resolve ``$name`` ids of the given commands, per script, in seq order.

    ``commands``: (script_id, seq, action, id, refid) of the commands that run.
    Returns one row per id field and ok lookup value: script_id, seq, field, written,
    resolved.
    """
    cmds = commands.select(*KEY, "action", "id", "refid").withColumn(
        "_create_id", F.when(F.col("action") == "create", create_id(F.col("script_id"), F.col("seq")))
    )
    cmds = cut_lineage(cmds)
    id_uses = cmds.where(F.col("id").isNotNull()).select(*KEY, F.lit("id").alias("field"), F.col("id").alias("written"))
    lookup_uses = checks.where(F.col("lookup_status") == "ok").join(cmds.select(*KEY), KEY, "left_semi").select(
        *KEY, F.col("attribute").alias("field"), F.col("lookup_id").alias("written")
    )
    uses = id_uses.unionByName(lookup_uses).withColumn(
        "name", F.when(F.col("written").startswith("$"), F.expr("substring(written, 2)"))
    )
    builtin = F.col("name").isin(*BUILTIN_NAMES)

    # 1. names defined by creates: refids and lastcreatedid
    creates = cmds.where(F.col("action") == "create")
    defs = creates.where(F.col("refid").isNotNull()).select(
        "script_id", F.col("refid").alias("name"), "seq", F.col("_create_id").alias("_v")
    ).unionByName(creates.select("script_id", F.lit("lastcreatedid").alias("name"), "seq", F.col("_create_id").alias("_v")))
    plain = uses.where(F.col("name").isNotNull() & ~builtin)
    rows = defs.select("script_id", "name", (F.col("seq") * 2 + 1).alias("_o"), "_v", F.lit(None).cast("string").alias("field"),
                       F.lit(None).cast("string").alias("written"), "seq").unionByName(
        plain.select("script_id", "name", (F.col("seq") * 2).alias("_o"), F.lit(None).cast("string").alias("_v"), "field", "written", "seq")
    )
    step1 = last_before(rows, ["script_id", "name"], "_o", "_v", "_resolved").where(F.col("field").isNotNull())
    resolved_plain = step1.select(*KEY, "field", "written", F.coalesce("_resolved", "written").alias("resolved"))

    # 2. built-in names defined by updates, deletes and creates of that refid: find the defining command
    named = (F.col("action") == "create") & F.col("refid").isin(*BUILTIN_NAMES)
    defining = cmds.where(F.col("action").isin("update", "delete") | named)
    changes = defining.select(
        "script_id",
        F.when(named, F.col("refid")).when(F.col("action") == "update", "lastupdatedid").otherwise("lastdeletedid").alias("name"),
        (F.col("seq") * 2 + 1).alias("_o"),
        F.col("seq").alias("_v"),
        F.lit(None).cast("string").alias("field"),
        F.lit(None).cast("string").alias("written"),
        "seq",
    )
    bi = uses.where(builtin).select(
        "script_id", "name", (F.col("seq") * 2).alias("_o"), F.lit(None).cast("bigint").alias("_v"), "field", "written", "seq"
    )
    definer = last_before(changes.unionByName(bi), ["script_id", "name"], "_o", "_v", "_definer").where(
        F.col("field").isNotNull()
    ).select(*KEY, "field", "written", "_definer")
    definer = cut_lineage(definer)

    # resolved id of each update/delete; a built-in id points at its definer
    own = (
        defining.select(*KEY, F.coalesce("_create_id", "id").alias("id"), F.col("_create_id").isNotNull().alias("_new"))
        .join(resolved_plain.where(F.col("field") == "id").select(*KEY, "resolved"), KEY, "left")
        .join(definer.where(F.col("field") == "id").select(*KEY, F.col("_definer").alias("ptr")), KEY, "left")
        .select(
            *KEY,
            F.when(F.col("_new"), F.col("id")).when(F.col("ptr").isNull(), F.coalesce("resolved", "id")).alias("val"),
            F.when(~F.col("_new"), F.col("ptr")).alias("ptr"),
        )
    )
    nodes = _jump(own)

    # every use of a built-in name takes its definer's resolved id
    vals = nodes.select("script_id", F.col("seq").alias("_definer"), F.col("val").alias("_dv"))
    resolved_builtin = definer.join(vals, ["script_id", "_definer"], "left").select(
        *KEY, "field", "written", F.coalesce("_dv", "written").alias("resolved")
    )
    literal = uses.where(F.col("name").isNull()).select(*KEY, "field", "written", F.col("written").alias("resolved"))
    return literal.unionByName(resolved_plain).unionByName(resolved_builtin)


def _jump(nodes: DataFrame) -> DataFrame:
    """Pointer jumping: ``val`` of a node with ``ptr`` becomes its target's value.

    Each round replaces a pointer by its target's pointer (or value), halving every
    chain, so a chain of n nodes needs about log2(n) rounds.
    """
    nodes = cut_lineage(nodes)
    while nodes.where(F.col("ptr").isNotNull()).limit(1).count() > 0:
        target = nodes.select("script_id", F.col("seq").alias("ptr"), F.col("val").alias("_tv"), F.col("ptr").alias("_tp"))
        nodes = nodes.join(target, ["script_id", "ptr"], "left").select(
            *KEY,
            F.when(F.col("ptr").isNull(), F.col("val")).when(F.col("_tp").isNull(), F.col("_tv")).alias("val"),
            F.when(F.col("ptr").isNotNull() & F.col("_tp").isNotNull(), F.col("_tp")).alias("ptr"),
        )
        nodes = cut_lineage(nodes)
    return nodes


# ------------------------------------------------------------------ replay


def command_values(checks: DataFrame, resolved: DataFrame) -> DataFrame:
    """Each attribute entry's text as written to the record: strings as written, numbers
    as their JSON text, booleans 'true'/'false', lookups the resolved id, option labels
    their code; null clears. Columns: script_id, seq, attribute, text."""
    res = resolved.where(F.col("field") != "id").select(*KEY, F.col("field").alias("attribute"), F.col("resolved"))
    e = checks.join(res, [*KEY, "attribute"], "left")
    text = (
        F.when(F.col("jtype") == "null", F.lit(None))
        .when(F.col("type").isin(*LOOKUP_TYPES), F.coalesce(F.col("resolved"), F.col("lookup_id")))
        .when(F.col("code").isNotNull(), F.col("code").cast("string"))
        .otherwise(F.col("text"))
    )
    return e.select(*KEY, "entity", "attribute", text.cast("string").alias("text"))


def change_commands(validated: DataFrame, resolved: DataFrame) -> DataFrame:
    """Create, update and delete commands that run, with the record id they act on."""
    ids = resolved.where(F.col("field") == "id").select(*KEY, F.col("resolved").alias("_rid"))
    cmds = validated.where((F.col("outcome") == "ok") & F.col("action").isin(*CHANGES)).join(ids, KEY, "left")
    rid = F.when(F.col("action") == "create", create_id(F.col("script_id"), F.col("seq"))).otherwise(F.col("_rid"))
    return cmds.select(*KEY, "action", "entity", rid.alias("record_id"))


def with_order(cmds: DataFrame) -> DataFrame:
    """Add ``gidx``: the global position of each command in (script_id, seq) order."""
    return number_rows(cmds, [F.col("script_id"), F.col("seq")], 0, "gidx")


def liveness(cmds: DataFrame, base_ids: DataFrame) -> DataFrame:
    """Add ``live`` (the record is live before the command) and ``failed`` (an update or
    delete of a record that is not live). ``cmds`` carries gidx; ``base_ids`` is
    (entity, record_id) of the current records."""
    events = cmds.withColumn("_event", F.when(F.col("action").isin("create", "delete"), F.col("action")))
    prev = last_before(events, ["entity", "record_id"], "gidx", "_event", "_prev")
    base = base_ids.select("entity", "record_id", F.lit(True).alias("_in_base"))
    prev = prev.join(base, ["entity", "record_id"], "left")
    live = F.when(F.col("_prev").isNotNull(), F.col("_prev") == "create").otherwise(F.coalesce("_in_base", F.lit(False)))
    return (
        prev.withColumn("live", live)
        .withColumn("failed", F.col("action").isin("update", "delete") & ~F.col("live"))
        .drop("_event", "_prev", "_in_base")
    )


#: Scripts that depend on each other are replayed in one task up to so many commands together.
TOGETHER = 200_000


def until(cmds: DataFrame, stops: DataFrame) -> DataFrame:
    """Commands up to each script's stop; the failing one stays in, as it changes nothing."""
    reached = F.col("stopped_at").isNull() | (F.col("seq") <= F.col("stopped_at"))
    return cmds.join(stops, "script_id", "left").where(reached).drop("stopped_at")


def _first(failing: DataFrame) -> DataFrame:
    return failing.groupBy("script_id").agg(F.min("seq").alias("stopped_at"))


def _replay_group(commands: pd.DataFrame) -> pd.DataFrame:
    """Where the scripts of one group stop, running their commands in order."""
    live: dict[tuple, bool] = {}
    stopped: dict[str, int] = {}
    ordered = commands.sort_values("gidx")
    for script, seq, action, entity, record, there in zip(*(ordered[c] for c in ("script_id", "seq", "action", "entity", "record_id", "there")), strict=True):
        if script in stopped:
            continue
        if action == "create":
            live[entity, record] = True
        elif action == "refused" or not live.get((entity, record), there):
            stopped[script] = seq
        elif action == "delete":
            live[entity, record] = False
    return pd.DataFrame({"script_id": list(stopped), "stopped_at": list(stopped.values())})


def _by_rounds(cmds: DataFrame, base_ids: DataFrame, stops: DataFrame) -> DataFrame:
    """Stops of scripts too many for one task: judged over and over until no stop moves."""
    while True:
        judged = liveness(until(cmds, stops).where("action <> 'refused'"), base_ids)
        failing = judged.where("failed").select(*KEY).unionByName(until(cmds, stops).where("action = 'refused'").select(*KEY))
        moved = cut_lineage(_first(failing))
        if _same_stops(stops, moved):
            return moved
        stops = moved


def find_stops(cmds: DataFrame, base_ids: DataFrame, together: int = TOGETHER) -> DataFrame:
    """The first failing command of each script that has one: ``script_id``, ``stopped_at``.

    ``cmds`` are changes and refused callbacks (action ``refused``), with ``gidx``. A script's stop depends
    on another only if that one stopped before a create or delete of a record both act on. Such
    scripts form groups; what a chain of them comes to is found in one pass over their commands.
    """
    judged = cut_lineage(liveness(cmds, base_ids))
    stops = cut_lineage(_first(judged.where("failed or action = 'refused'").select(*KEY)))
    record = ["entity", "record_id"]
    events = judged.where(F.col("action").isin("create", "delete"))
    undone = events.join(stops, "script_id").where("seq > stopped_at").select(*record).distinct()
    touching = judged.where("record_id is not null").select("script_id", *record).distinct()
    # records that several scripts act on, one of them by creating or deleting it
    ends = F.min("script_id") != F.max("script_id")
    shared = touching.join(events.select(*record).distinct(), record, "left_semi").groupBy(*record).agg(ends.alias("several")).where("several")
    moving = undone.join(shared, record, "left_semi")
    if moving.isEmpty():
        return stops
    node = F.concat(F.lit("record "), F.to_json(F.array(*record)))  # smaller than any script's, and so than its own group's
    links = touching.join(shared, record, "left_semi").select(F.concat(F.lit("script "), "script_id").alias("a"), node.alias("b"))
    groups = component_roots(links)
    nodes = groups.unionByName(groups.select(F.col("root").alias("node"), "root")).distinct()
    affected = nodes.join(moving.select(node.alias("node")), "node", "left_semi").select("root").distinct()
    member = groups.where(F.col("node").startswith("script ")).join(affected, "root", "left_semi").select(F.expr("substring(node, 8)").alias("script_id"), "root")
    again = cut_lineage(cmds.join(member, "script_id").join(base_ids.select(*record, F.lit(True).alias("there")), record, "left").fillna(False, ["there"]))
    sizes = again.groupBy("root").agg((F.count("*") <= together).alias("small"))
    dealt = again.join(sizes, "root")
    settled = dealt.where("small").groupBy("root").applyInPandas(_replay_group, "script_id string, stopped_at bigint")
    large = dealt.where("not small").select(*cmds.columns)
    if not large.isEmpty():
        settled = settled.unionByName(_by_rounds(large, base_ids, stops.join(large.select("script_id").distinct(), "script_id", "left_semi")))
    return cut_lineage(stops.join(member, "script_id", "left_anti").unionByName(settled))


def stop_at_first_failure(
    cmds: DataFrame,
    base_ids: DataFrame,
    refused_callbacks: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Replay with the rule that a script's first failure ends it.

    ``cmds`` holds the commands that run, with ``gidx``; callbacks among them fail
    when ``refused_callbacks`` (given the commands reached) lists them. What a callback sees
    depends on all commands before it, so callbacks are asked again until their answers stay.
    Returns (changes up to each script's stop, with ``live``/``failed``; stops per script:
    script_id, stopped_at). Changes that did not fail are the effective ones.
    """
    cmds = cut_lineage(cmds)
    changes = cmds.where(F.col("action").isin(*CHANGES))
    stops = find_stops(changes, base_ids)
    refused = None
    while refused_callbacks is not None:
        now = cut_lineage(_first(refused_callbacks(until(cmds, stops)).select(*KEY)))
        if now.isEmpty() if refused is None else _same_stops(refused, now):
            break
        refused = now
        told = cmds.join(refused.withColumnRenamed("stopped_at", "seq"), KEY, "left_semi").withColumn("action", F.lit("refused"))
        stops = find_stops(changes.unionByName(told), base_ids)
    return cut_lineage(liveness(until(changes, stops), base_ids)), stops


def _same_stops(a: DataFrame, b: DataFrame) -> bool:
    """Whether two stop tables (one row per script) agree, in one job."""
    x = a.select("script_id", F.col("stopped_at").alias("_a"))
    y = b.select("script_id", F.col("stopped_at").alias("_b"))
    differ = x.join(y, "script_id", "full").where(~F.col("_a").eqNullSafe(F.col("_b")))
    return differ.limit(1).count() == 0


def final_records(effective: DataFrame, values: DataFrame, base: DataFrame) -> DataFrame:
    """Records touched by effective commands: entity, record_id, deleted, attrs.

    ``base`` is the current records (entity, record_id, attributes array). ``attrs`` is
    the base texts (unset as null) overlaid by the last applied create or update per
    attribute; null for deleted records.
    """
    touched = effective.groupBy("entity", "record_id").agg(
        F.max_by(F.col("action"), F.when(F.col("action").isin("create", "delete"), F.col("gidx"))).alias("_last_cd")
    )
    writes = (
        values.join(effective.where(F.col("action").isin("create", "update")).select(*KEY, "gidx", "record_id"), KEY)
        .groupBy("entity", "record_id", "attribute")
        .agg(F.max_by("text", "gidx").alias("text"))
    )
    overlay = writes.groupBy("entity", "record_id").agg(
        F.map_from_entries(F.collect_list(F.struct("attribute", "text"))).alias("_new")
    )
    base_maps = base.join(touched.select("entity", "record_id"), ["entity", "record_id"], "left_semi").select(
        "entity",
        "record_id",
        F.map_from_entries(
            F.transform(
                last_wins(F.col("attributes")),
                lambda e: F.struct(e.getField("key"), F.when(e.getField("kind") != "unset", e.getField("text"))),
            )
        ).alias("_base"),
    ).dropDuplicates(["entity", "record_id"])
    j = touched.join(overlay, ["entity", "record_id"], "left").join(base_maps, ["entity", "record_id"], "left")
    new = F.coalesce(F.col("_new"), F.create_map().cast("map<string,string>"))
    old = F.coalesce(F.col("_base"), F.create_map().cast("map<string,string>"))
    merged = F.map_concat(F.map_filter(old, lambda k, v: ~F.map_contains_key(new, k)), new)
    deleted = F.coalesce(F.col("_last_cd") == "delete", F.lit(False))
    return j.select("entity", "record_id", deleted.alias("deleted"), F.when(~deleted, merged).alias("attrs"))
