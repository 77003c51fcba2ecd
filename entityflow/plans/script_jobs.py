"""Change-script jobs: read, check, validate, resolve, replay and encode.

``ScriptRun`` parses the landed script lines once (the only Python step), then every
job works on its checkpointed output with Spark joins, windows and aggregates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entityflow.operators import scripts as ops
from entityflow.functions.values import last_wins
from entityflow.operators.asof import sum_before
from entityflow.plans.catalog_jobs import load_catalog
from entityflow.session import cut_lineage, work_dir
from entityflow.sources.metadata import LOOKUP_TYPES, OPTION_TYPES
from entityflow.sources.records import current_records
from entityflow.sources.tables import read_table

SCRIPT_ORG = "cedarprod"


class ScriptRun:
    """Parsed, checked and validated change scripts of one org, computed once."""

    def __init__(
        self, spark: SparkSession, tables: str, org: str = SCRIPT_ORG, rewrite: Callable[[DataFrame], DataFrame] | None = None
    ):
        self.spark = spark
        self.tables = tables
        self.org = org
        self.cat = ops.ScriptCatalog.of(load_catalog(spark, tables), org)
        parsed = ops.parsed_commands(read_table(spark, tables, "script_lines"))
        self.parsed = cut_lineage(rewrite(parsed) if rewrite else parsed)
        self.checks = cut_lineage(ops.value_checks(self.parsed, self.cat))
        self.validated = cut_lineage(ops.validate(self.parsed, self.checks, self.cat))
        self._base = None
        self._base_ids = None

    def running(self, valid_scripts_only: bool = True) -> DataFrame:
        """Commands with outcome ok (of valid scripts only, unless asked otherwise)."""
        ok = self.validated.where(F.col("outcome") == "ok")
        return ok.where(F.col("script_valid")) if valid_scripts_only else ok

    def resolved(self, valid_scripts_only: bool = True) -> DataFrame:
        return cut_lineage(ops.resolve(self.running(valid_scripts_only), self.checks))

    def base(self) -> DataFrame:
        """Current records of the org, every entity."""
        if self._base is None:
            recs = current_records(read_table(self.spark, self.tables, "entity_records"), self.org)
            self._base = recs.where(F.col("record_id").isNotNull())
        return self._base

    def base_ids(self) -> DataFrame:
        """Ids of current records: those that any landed row has, read without the records."""
        if self._base_ids is None:
            rows = read_table(self.spark, self.tables, "entity_records").where(F.col("org") == self.org)
            self._base_ids = cut_lineage(rows.where("record_id is not null").select("entity", "record_id").distinct())
        return self._base_ids

    def ordered_changes(self, valid_scripts_only: bool = True, with_callbacks: bool = False) -> tuple[DataFrame, DataFrame]:
        """(changes with record ids and gidx, resolved ids) of the commands that run."""
        resolved = self.resolved(valid_scripts_only)
        changes = ops.change_commands(self.running(valid_scripts_only), resolved)
        if with_callbacks:
            callbacks = self.running(valid_scripts_only).where(F.col("action") == "callback").select(
                *ops.KEY, "action", "entity", F.lit(None).cast("string").alias("record_id")
            )
            changes = changes.unionByName(callbacks)
        return ops.with_order(changes), resolved

    def values(self, resolved: DataFrame) -> DataFrame:
        return ops.command_values(self.checks, resolved)


# ------------------------------------------------------------------ reading and checks


def read_commands(spark: SparkSession, tables: str) -> DataFrame:
    """Script lines parsed into numbered, normalised commands."""
    parsed = ops.parsed_commands(read_table(spark, tables, "script_lines"))
    return ops.read_commands(parsed)


def find_unknown_attributes(spark: SparkSession, tables: str) -> DataFrame:
    """Every attribute a command names that its (catalogued) entity does not have."""
    run = ScriptRun(spark, tables)
    return run.checks.where(~F.col("known")).select("script_id", "seq", "entity", "attribute")


def label_to_code(spark: SparkSession, tables: str) -> DataFrame:
    """Option labels in scripts translated to codes; misses list the set's choices."""
    run = ScriptRun(spark, tables)
    return run.checks.where((F.col("jtype") == "string") & F.col("type").isin(*OPTION_TYPES)).select(
        "script_id", "seq", "attribute", F.col("text").alias("label"), F.col("code").cast("int"), "choices"
    )


def resolve_lookup_target(spark: SparkSession, tables: str) -> DataFrame:
    """Target entity of every lookup value in scripts, with errors flagged."""
    run = ScriptRun(spark, tables)
    return run.checks.where(F.col("type").isin(*LOOKUP_TYPES)).select(
        "script_id", "seq", "attribute", F.col("lookup_status").alias("status"),
        F.col("lookup_id").alias("id"), F.col("lookup_target").alias("target"),
    )


def coerce_values(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each script value can be written to its attribute's type."""
    run = ScriptRun(spark, tables)
    return run.checks.where(F.col("known")).select("script_id", "seq", "attribute", "valid")


def validate_commands(spark: SparkSession, tables: str) -> DataFrame:
    """Outcome of every command and whether its script may run."""
    run = ScriptRun(spark, tables)
    return run.validated.select("script_id", "seq", "outcome", "reason", "script_valid")


def resolve_refids(spark: SparkSession, tables: str) -> DataFrame:
    """``$name`` ids of valid scripts resolved to the ids of earlier commands."""
    return ScriptRun(spark, tables).resolved()


# ------------------------------------------------------------------ record changes


def create_records(spark: SparkSession, tables: str) -> DataFrame:
    """Attribute values of every create in valid scripts, under its deterministic id."""
    run = ScriptRun(spark, tables)
    resolved = run.resolved()
    creates = run.running().where(F.col("action") == "create").select(
        *ops.KEY, ops.create_id(F.col("script_id"), F.col("seq")).alias("record_id")
    )
    return run.values(resolved).join(creates, ops.KEY).select("entity", "record_id", "attribute", "text")


def update_records(spark: SparkSession, tables: str) -> DataFrame:
    """Last value per attribute of updates applied to existing current records."""
    run = ScriptRun(spark, tables)
    resolved = run.resolved()
    updates = ops.change_commands(run.running(), resolved).where(F.col("action") == "update")
    updates = updates.join(run.base_ids(), ["entity", "record_id"], "left_semi")
    vals = run.values(resolved).drop("entity").join(updates, ops.KEY)
    return vals.groupBy("entity", "record_id", "attribute").agg(
        F.max_by("text", F.struct("script_id", "seq")).alias("text")
    )


def delete_records(spark: SparkSession, tables: str) -> DataFrame:
    """Current records deleted at least once by valid scripts."""
    run = ScriptRun(spark, tables)
    deletes = ops.change_commands(run.running(), run.resolved()).where(F.col("action") == "delete")
    return deletes.join(run.base_ids(), ["entity", "record_id"], "left_semi").select("entity", "record_id").distinct()


def contested_records(spark: SparkSession, tables: str) -> DataFrame:
    """Records that commands of more than one valid script change in the same run.

    Their final state depends on the order the scripts run in, so they are the ones to
    review before reordering or splitting a run. One row per record: entity, record_id,
    scripts (distinct scripts changing it), commands, first_script, last_script and the
    sorted actions used. Two aggregation levels, each combined map-side, so a record
    touched by very many commands never gathers them in one task.
    """
    run = ScriptRun(spark, tables)
    changes = ops.change_commands(run.running(), run.resolved()).where(F.col("record_id").isNotNull())
    used = {action: F.max(F.col("action") == action).alias(action) for action in sorted(ops.CHANGES)}
    per_script = changes.groupBy("entity", "record_id", "script_id").agg(F.count(F.lit(1)).alias("commands"), *used.values())
    per_record = per_script.groupBy("entity", "record_id").agg(
        F.count(F.lit(1)).alias("scripts"),
        F.sum("commands").alias("commands"),
        F.min("script_id").alias("first_script"),
        F.max("script_id").alias("last_script"),
        F.array_compact(F.array(*(F.when(F.max(action), F.lit(action)) for action in used))).alias("actions"),
    )
    return per_record.where(F.col("scripts") >= 2).select(
        "entity", "record_id", F.col("scripts").cast("bigint"), F.col("commands").cast("bigint"),
        "first_script", "last_script", "actions",
    )


def write_snapshot(run: ScriptRun, final: DataFrame, target: str) -> None:
    """Next snapshot of every touched entity: untouched current records plus the final
    state of touched ones (deleted records removed), partitioned by entity."""
    touched_entities = final.select("entity").distinct()
    base = run.base().join(touched_entities, "entity", "left_semi")
    base_rows = base.select(
        "entity",
        "record_id",
        F.map_from_entries(
            F.transform(last_wins(F.col("attributes")), lambda e: F.struct(e.getField("key"), F.when(e.getField("kind") != "unset", e.getField("text"))))
        ).alias("attrs"),
    ).dropDuplicates(["entity", "record_id"])
    untouched = base_rows.join(final.select("entity", "record_id"), ["entity", "record_id"], "left_anti")
    rows = untouched.unionByName(final.where(~F.col("deleted")).select("entity", "record_id", "attrs"))
    rows.write.mode("overwrite").partitionBy("entity").parquet(target)


def replay(run: ScriptRun) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(judged changes, stops, final records) of valid scripts run in order."""
    cmds, resolved = run.ordered_changes()
    judged, stops = ops.stop_at_first_failure(cmds, run.base_ids())
    effective = judged.where(~F.col("failed"))
    final = cut_lineage(ops.final_records(effective, run.values(resolved), run.base()))
    return judged, stops, final


def apply_script(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Valid scripts run in order; the first failing command stops its script."""
    run = ScriptRun(spark, tables)
    _, _, final = replay(run)
    write_snapshot(run, final, target or work_dir(spark, "snapshot"))
    return final


def apply_batch(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Every ok command of every script applied in order, failures only skipped; one
    outcome per script line."""
    return _run_batch(ScriptRun(spark, tables), target or work_dir(spark, "batch-snapshot"))


def _run_batch(run: ScriptRun, target: str) -> DataFrame:
    cmds, resolved = run.ordered_changes(valid_scripts_only=False)
    judged = cut_lineage(ops.liveness(cmds, run.base_ids()))
    effective = judged.where(~F.col("failed"))
    final = ops.final_records(effective, run.values(resolved), run.base())
    write_snapshot(run, cut_lineage(final), target)
    v = run.validated.select(*ops.KEY, "outcome", "action")
    j = v.join(judged.select(*ops.KEY, "failed", F.col("record_id").alias("_rid")), ops.KEY, "left")
    status = (
        F.when(F.col("outcome") == "error", "invalid")
        .when(F.col("outcome") == "ignored", "ignored")
        .when((F.col("outcome") == "skipped") | (F.col("action") == "callback"), "skipped")
        .when(F.col("failed"), "failed")
        .otherwise("applied")
    )
    return j.select(*ops.KEY, status.alias("status"), F.when(F.col("_rid").isNotNull(), F.col("_rid")).alias("id"))


def run_change_script(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """The change-script command end to end: validate, report errors, apply valid
    scripts, write per-command outcomes and the next snapshot; one row per script."""
    run = ScriptRun(spark, tables)
    out = target or work_dir(spark, "change-run")
    errors = run.validated.where(F.col("outcome") == "error").select("script_id", "seq", "reason", "action", "entity")
    errors.write.mode("overwrite").parquet(f"{out}/errors")
    for row in spark.read.parquet(f"{out}/errors").toLocalIterator():  # one partition at a time
        print(f"{row.script_id} command {row.seq}: {row.reason}")
    judged, stops, final = replay(run)
    write_snapshot(run, final, f"{out}/snapshot")
    happened = (
        run.validated.select(*ops.KEY, "outcome", "reason", "script_valid", "action")
        .join(judged.select(*ops.KEY, "failed"), ops.KEY, "left")
        .join(stops, "script_id", "left")
    )
    status = (
        F.when(~F.col("script_valid"), "not run")
        .when(F.col("seq") > F.col("stopped_at"), "not reached")
        .when(F.col("failed"), "failed")
        .when(F.col("failed").isNotNull(), "applied")
        .otherwise("skipped")
    )
    outcomes = happened.select(*ops.KEY, "outcome", "reason", "script_valid", status.alias("status"))
    outcomes.write.mode("overwrite").parquet(f"{out}/outcomes")
    per_script = run.validated.groupBy("script_id").agg(
        F.count(F.lit(1)).alias("commands"),
        F.count_if(F.col("outcome") == "error").alias("errors"),
    )
    applied = judged.where(~F.col("failed")).groupBy("script_id").agg(F.count(F.lit(1)).alias("applied"))
    return (
        per_script.join(applied, "script_id", "left")
        .join(stops, "script_id", "left")
        .select(
            "script_id",
            F.col("commands").cast("bigint"),
            F.col("errors").cast("bigint"),
            (F.col("errors") == 0).alias("valid"),
            F.when(F.col("errors") == 0, F.coalesce(F.col("applied"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("applied"),
            F.when(F.col("errors") == 0, F.col("stopped_at")).cast("bigint").alias("stopped_at"),
        )
    )


# ------------------------------------------------------------------ user hooks


CHECK_SCHEMA = "struct<check:string,entity:string,atLeast:bigint,atMost:bigint>"


def count_check(callbacks: DataFrame) -> DataFrame:
    """Default user check for callbacks: ``{"check": "count", "entity": e, "atLeast": n,
    "atMost": m}`` passes when the live record count of ``e`` at that point is within
    the bounds. Other checks pass. The count is carried on as ``observed_count``."""
    c = F.from_json("context", CHECK_SCHEMA)
    is_count = c.getField("check") == "count"
    ok = (
        F.coalesce(F.col("live_count") >= c.getField("atLeast"), F.lit(True))
        & F.coalesce(F.col("live_count") <= c.getField("atMost"), F.lit(True))
    )
    return callbacks.select(
        *ops.KEY,
        F.when(is_count, ok).otherwise(F.lit(True)).alias("passed"),
        F.create_map(F.lit("observed_count"), F.col("live_count").cast("string")).alias("added"),
    )


def _callback_counts(run: ScriptRun) -> Callable[[DataFrame], DataFrame]:
    """Given the commands still running (with gidx), each reached callback with the live
    record count of the entity its context names, at its position in the global order:
    (script_id, seq, context, entity, live_count). The count is the base count plus
    effective creates minus effective deletes before it, summed with bucketed prefix
    sums so one busy entity is not gathered in a single task."""
    contexts = run.running().where(F.col("action") == "callback").select(
        *ops.KEY, "context", F.from_json("context", CHECK_SCHEMA).getField("entity").alias("_check_entity")
    )
    base_counts = run.base_ids().groupBy("entity").agg(F.count(F.lit(1)).alias("_base"))

    def counts(effective: DataFrame) -> DataFrame:
        judged = ops.liveness(effective.where(F.col("action").isin(*ops.CHANGES)), run.base_ids())
        delta = judged.where(~F.col("failed")).select(
            "entity", "gidx",
            F.when(F.col("action") == "create", 1).when(F.col("action") == "delete", -1).otherwise(0).alias("_d"),
            F.lit(None).cast("string").alias("script_id"),
            F.lit(None).cast("bigint").alias("seq"),
            F.lit(None).cast("string").alias("context"),
        )
        cbs = effective.where(F.col("action") == "callback").join(contexts, ops.KEY).select(
            F.col("_check_entity").alias("entity"), "gidx", F.lit(0).alias("_d"), *ops.KEY, "context"
        )
        counted = sum_before(delta.unionByName(cbs), ["entity"], "gidx", "_d", "_so_far").where(
            F.col("script_id").isNotNull()
        )
        return counted.join(base_counts, "entity", "left").select(
            *ops.KEY, "context", "entity",
            (F.coalesce(F.col("_base"), F.lit(0)) + F.col("_so_far")).cast("bigint").alias("live_count"),
        )

    return counts


TEXTS = "map<string,string>"


def _extended(context: Column, more: Column) -> Column:
    """One map of texts with the entries of both; those of ``more`` win."""
    added = F.coalesce(more, F.create_map().cast(TEXTS))
    return F.map_concat(F.map_filter(context, lambda k, _: ~F.map_contains_key(added, k)), added)


def _callback_answers(run: ScriptRun, check: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    """Given the commands reached, every callback with what ``check`` says of it.

    What passing callbacks add is carried on to the later ones of their script. All are asked at
    once, and again with what the earlier ones added, until no answer changes: as often as the
    longest chain of callbacks that rely on each other, not once per callback.
    """
    counts = _callback_counts(run)
    earlier = Window.partitionBy("script_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    nothing = F.create_map().cast(TEXTS)

    def answers(reached: DataFrame) -> DataFrame:
        asked = cut_lineage(counts(reached).withColumn("carried", nothing))
        told = None
        while True:
            answered = cut_lineage(asked.join(check(asked).select(*ops.KEY, "passed", F.col("added").cast(TEXTS).alias("added")), ops.KEY))
            digest = answered.agg(F.count("*"), F.sum(F.xxhash64(*ops.KEY, "passed", F.to_json("added")).cast("decimal(38,0)"))).first()
            if digest == told:
                return answered
            told = digest
            before = F.collect_list(F.when(F.col("passed"), F.col("added"))).over(earlier)
            asked = answered.withColumn("carried", F.aggregate(before, nothing, _extended)).drop("passed", "added")

    return answers


def script_checkpoints(
    spark: SparkSession, tables: str, check: Callable[[DataFrame], DataFrame] = count_check
) -> DataFrame:
    """Valid scripts run in order with a user check at each callback: a failed check stops its
    script, a passing one extends the context that the script's later callbacks see.

    ``check`` gets one row per callback: script_id, seq, its own ``context`` (JSON), ``entity`` and its
    ``live_count`` at that point, and in ``carried`` what earlier callbacks of the script added (a map of
    texts, the latest value of a name). It returns script_id, seq, ``passed`` and ``added`` (such a map or null).
    The result has one row per callback reached: script_id, seq, entity, live_count, passed, and the
    context after it: its own, over what was carried on, under what it added if it passed."""
    run = ScriptRun(spark, tables)
    cmds, _ = run.ordered_changes(with_callbacks=True)
    answers = _callback_answers(run, check)
    _, stops = ops.stop_at_first_failure(cmds, run.base_ids(), lambda reached: answers(reached).where(~F.col("passed")))
    own = F.coalesce(F.from_json("context", TEXTS), F.create_map().cast(TEXTS))
    known = _extended(F.col("carried"), own)
    context = F.when(F.col("passed"), _extended(known, F.col("added"))).otherwise(known)
    return answers(ops.until(cmds, stops)).select(*ops.KEY, "entity", "live_count", "passed", F.to_json(context).alias("context"))


def default_pre_hook(commands: DataFrame) -> DataFrame:
    """Fill a missing description with '<action> <entity>'."""
    return commands.withColumn(
        "description", F.coalesce(F.col("description"), F.concat_ws(" ", F.col("action"), F.col("entity")))
    )


def default_post_hook(outcomes: DataFrame) -> DataFrame:
    """Record each outcome in the context as ``{"last_status": status, "last_id": id}``."""
    return outcomes.withColumn(
        "context", F.to_json(F.struct(F.col("status").alias("last_status"), F.col("id").alias("last_id")))
    )


def command_hooks(
    spark: SparkSession,
    tables: str,
    pre: Callable[[DataFrame], DataFrame] = default_pre_hook,
    post: Callable[[DataFrame], DataFrame] = default_post_hook,
) -> DataFrame:
    """Commands rewritten by a pre-hook, replayed as a batch, outcomes rewritten by a
    post-hook. Hooks act on whole frames; what the pre-hook returns is what runs, so it
    may ignore commands or change their action, entity, id or attributes."""
    run = ScriptRun(spark, tables, rewrite=pre)
    outcomes = _run_batch(run, work_dir(spark, "hooked-snapshot"))
    described = outcomes.join(run.parsed.select(*ops.KEY, "description"), ops.KEY, "left")
    return post(described)


def encode_requests(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """The outbox of request bodies: creates, updates and deletes of valid scripts (ids
    resolved), and associate and disassociate requests. Written as a table."""
    from entityflow.operators.outbox import command_bodies, link_bodies

    run = ScriptRun(spark, tables)
    resolved = run.resolved()
    changes = ops.change_commands(run.running(), resolved)
    values = run.values(resolved).join(
        run.checks.select(*ops.KEY, "attribute", "type", "lookup_target"), [*ops.KEY, "attribute"]
    ).select(*ops.KEY, "attribute", "type", "text", F.col("lookup_target").alias("target"))
    outbox = command_bodies(changes, values).unionByName(link_bodies(read_table(spark, tables, "link_requests")))
    out = target or work_dir(spark, "outbox")
    outbox.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
