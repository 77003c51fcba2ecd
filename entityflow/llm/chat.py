"""Chat logs to training text: events are folded into final messages, then rendered with a template.

Events carry ``conv_id``, ``seq`` (their order in the conversation), ``kind``, ``message_id``,
``role`` and ``text``:

- ``message`` gives a whole message; without a ``message_id`` it stands for itself;
- ``delta`` appends streamed text to its message;
- ``edit`` replaces the message's text;
- ``regenerate`` discards the message's text so far; later deltas build the new one.

A message stands where its first event does and has the role that its events name first.
Messages are folded on their own before conversations are put together, so a long stream
of deltas is spread over its messages. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, STOP = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
EVENTS = ["conv_id", "seq", "kind", "message_id", "role", "text"]


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, with or without backslashes in it, so that no text makes a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def fold_messages(events: DataFrame) -> DataFrame:
    """Final messages (``conv_id``, ``seq``, ``role``, ``text``) of logged events."""
    events = events.select(*EVENTS)
    whole = events.where("message_id is null").select("conv_id", "seq", "role", F.coalesce("text", F.lit("")).alias("text"))
    steps = F.array_sort(F.collect_list(F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))))
    logged = events.where("message_id is not null").groupBy("conv_id", "message_id").agg(steps.alias("steps"))
    # What counts is the last event that sets the text anew, and the deltas behind it.
    anew = F.array_max(F.transform("steps", lambda step, k: F.when(step["kind"] == "delta", -1).otherwise(k)))
    rest = F.filter("steps", lambda step, k: k >= F.col("anew"))
    text = F.array_join(F.transform(rest, lambda step: F.when(step["kind"] == "regenerate", "").otherwise(step["text"])), "")
    role = F.filter("steps", lambda step: step["role"].isNotNull())
    folded = logged.withColumn("anew", anew).select("conv_id", F.col("steps")[0]["seq"].alias("seq"), F.get(role, F.lit(0))["role"].alias("role"), text.alias("text"))
    return whole.unionByName(folded)


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per conversation: ``segments`` of training text, each with its place in the loss mask.

    The conversation's text is its segments put together: for each message, the start mark
    with the role, the message, and the stop mark. ``loss`` is true for the texts of the
    assistant. Messages with equal ``seq`` are ordered by role and text; a null role or text
    counts as empty; repeated rows without ``message_id`` are messages of their own.
    """
    turns = fold_messages(events).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", F.coalesce("role", F.lit("")).alias("role"), "text"))).alias("turns")
    )

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def rendered(turn: Column) -> Column:
        # A role is one line: its own line feeds are written as escapes.
        role = F.replace(F.replace(escape(turn["role"]), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
        return F.array(
            segment(F.concat(F.lit(START), role, F.lit("\n")), F.lit(False)),
            segment(escape(turn["text"]), turn["role"] == TRAINED_ROLE),
            segment(F.lit(f"{STOP}\n"), F.lit(False)),
        )

    return turns.select("conv_id", F.flatten(F.transform("turns", rendered)).alias("segments"))


def formatted(segments: Column) -> Column:
    """The training text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The (role, text) pairs of a formatted conversation."""

    parts = F.filter(F.split(text, START.replace("|", r"\|")), lambda part: part != "")

    def pair(part: Column) -> Column:
        role = F.split_part(part, F.lit("\n"), F.lit(1))
        # Placeholders keep an escaped backslash before an n apart from an escaped line feed.
        plain = F.replace(F.replace(F.replace(role, F.lit("\\\\"), F.lit("\0")), F.lit("\\n"), F.lit("\n")), F.lit("\0"), F.lit("\\"))
        body = F.substr(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(STOP) - 1)
        return F.struct(unescape(plain).alias("role"), unescape(body).alias("text"))

    return F.transform(parts, pair)
