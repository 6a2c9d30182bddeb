"""Rebuilding conversations from event logs and formatting them for training.

A chat service logs what happened, not what was said in the end: pieces of a
streamed answer, edits, and answers that were generated anew.  The log is
grouped by conversation, sorted, and folded into final messages, which a
template then marks.  Control strings inside texts are escaped, so that the
formatted conversation can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Begins a turn; the role and a line end follow.
OPEN = "### "
#: Ends a turn.
CLOSE = "</turn>\n"
#: Control strings and what stands for them inside texts; the first must come first.
ESCAPES = (("\\", "\\b"), ("###", "\\h"), ("</turn>", "\\t"), ("\n", "\\n"))


def _escape(text: Column, line_ends: bool) -> Column:
    for plain, safe in ESCAPES if line_ends else ESCAPES[:-1]:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def _unescape(text: Column, line_ends: bool) -> Column:
    for plain, safe in reversed(ESCAPES if line_ends else ESCAPES[:-1]):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of an event log: ``conv_id``, ``message``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``message`` (the place in the conversation),
    ``seq`` (the order of events), ``role``, ``kind`` and ``text``.  A ``delta``
    adds to the message; an ``edit`` or a ``regenerate`` replaces all of it, and
    later deltas add to that.  Null texts are empty, a null role too.  A repeated
    event counts once.  The role is that of the last event.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role"))
    logs = events.repartition("conv_id").groupBy("conv_id", "message").agg(F.sort_array(F.collect_set(event)).alias("events"))
    restart = F.array_max(F.transform("events", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i + 1).otherwise(1)))
    logs = logs.withColumn("final", F.slice("events", restart, F.size("events")))
    return logs.select("conv_id", "message", F.element_at("events", -1)["role"].alias("role"), F.array_join(F.transform("final", lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One training text per conversation: ``conv_id``, ``formatted``, ``loss``.

    ``loss`` lists the stretches (first code point and length) that a model
    should learn: the texts of ``learn_role``, without markers.
    """
    head = F.concat(F.lit(OPEN), _escape(F.col("role"), True), F.lit("\n"))
    turns = messages.select("conv_id", "message", (F.col("role") == learn_role).alias("learn"), head.alias("head"), _escape(F.col("text"), False).alias("body"))
    turns = turns.withColumn("turn", F.concat("head", "body", F.lit(CLOSE)))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("at", F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head"))
    part = F.struct("message", "turn", "learn", F.struct((F.col("at") + 1).cast("int").alias("first"), F.length("body").alias("length")).alias("span"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    return whole.select("conv_id", F.array_join(F.transform("parts", lambda p: p["turn"]), "").alias("formatted"),
                        F.transform(F.filter("parts", lambda p: p["learn"]), lambda p: p["span"]).alias("loss"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Adds ``turns`` (role and text of each) and ``learned`` (texts under the loss mask), both read from the formatted text."""
    pieces = F.filter(F.split("formatted", CLOSE), lambda p: p != "")
    turns = F.transform(pieces, lambda p: F.struct(
        _unescape(F.substring_index(p, "\n", 1).substr(F.lit(len(OPEN) + 1), F.length(p)), True).alias("role"),
        _unescape(p.substr(F.instr(p, "\n") + 1, F.length(p)), False).alias("text")))
    learned = F.transform("loss", lambda s: _unescape(F.col("formatted").substr(s["first"], s["length"]), False))
    return formatted.withColumns({"turns": turns, "learned": learned})


def conversation_digests(events: DataFrame) -> DataFrame:
    """Formats an event log and digests what the formatted conversations say when read back."""
    back = read_back(render(fold_events(events)))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
                       F.sha2(learned, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
