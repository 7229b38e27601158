"""Chat logs folded into final messages and rendered as training text.

A log holds one row per event of a conversation.  ``message`` opens a message,
``delta`` appends streamed text to it, ``edit`` replaces its text and
``regenerate`` throws its draft away and begins anew.  What counts is the text
since a message's last event that is no delta.

Each turn is rendered as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>``.  Control strings of this and other common templates that occur
inside a text get a backslash after their first character, so that no reader
takes them for marks; where backslashes stand there already, one more is added,
and taking one away restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Control strings without their first character, as a pattern.
_REST = r"(?:\|[a-z_]+\|>|/?s>|</?SYS>>|/?INST\])"
#: The role whose texts a model learns to write.
LEARNED = "assistant"


def escaped(text: Column) -> Column:
    """``text`` with all control strings broken up."""
    return F.regexp_replace(text, rf"([<\[])(\\*{_REST})", r"$1\\$2")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*{_REST})", "$1$2")


def _role_out(role: Column) -> Column:
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_in(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def final_messages(log: DataFrame) -> DataFrame:
    """``conversation, place, role, text``: each message of a log as its last events left it.

    ``log`` has ``conversation, message, seq, kind, role, text``; ``seq`` is of
    any type that has an order, and other columns are ignored.  ``place`` is the
    ``seq`` of a message's first event and gives the order of messages.  The role is that of the first
    event that names one.  Null texts and missing roles count as empty; deltas
    without an opening event make a message of their own; a repeated event
    counts each time.  An unknown kind replaces the text, as an edit does.
    """
    delta = F.col("kind").eqNullSafe("delta")
    event = F.struct("seq", F.when(delta, 1).otherwise(0).alias("is_delta"), F.coalesce("text", F.lit("")).alias("text"))
    folded = log.groupBy("conversation", "message").agg(
        F.min("seq").alias("place"), F.min(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))["role"].alias("role"),
        F.max(F.when(~delta, F.struct("seq"))).alias("reset"), F.array_sort(F.collect_list(event)).alias("events"))
    # Several texts set at one point of the log: the last in order stays.
    starts = F.filter("events", lambda e: (e["is_delta"] == 0) & e["seq"].eqNullSafe(F.col("reset.seq")))
    opening = F.when(F.size(starts) > 0, F.element_at(starts, -1)["text"]).otherwise("")
    later = F.filter("events", lambda e: (e["is_delta"] == 1) & (F.col("reset").isNull() | (F.struct(e["seq"].alias("seq")) >= F.col("reset"))))
    return folded.select("conversation", "place", F.coalesce("role", F.lit("")).alias("role"),
                         F.concat(opening, F.array_join(F.transform(later, lambda e: e["text"]), "")).alias("text"))


def rendered(messages: DataFrame) -> DataFrame:
    """``conversation, segments`` for each conversation of ``conversation, place, role, text``.

    The segments' texts, joined, are the training text.  ``loss`` marks those
    that a model learns to write: what the assistant says, without the marks
    around it.  Messages at one place are ordered by role and text.  A
    conversation becomes one value, so it must fit into one.
    """
    turns = messages.select("conversation", F.struct("place", "role", "text").alias("turn"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    parts = lambda t: F.array(segment(F.concat(F.lit(START), _role_out(t["role"]), F.lit("\n")), F.lit(False)),
                              segment(escaped(t["text"]), t["role"] == LEARNED), segment(F.lit(END + "\n"), F.lit(False)))
    return turns.groupBy("conversation").agg(F.array_sort(F.collect_list("turn")).alias("turns")).select(
        "conversation", F.flatten(F.transform("turns", parts)).alias("segments"))


def training_text(segments: Column) -> Column:
    """The whole text of a rendered conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def turns_of(text: Column) -> Column:
    """Roles and texts read back from a conversation's training text."""
    pieces = F.split(text, r"\Q" + START + r"\E")
    blocks = F.slice(pieces, 2, F.size(pieces) - 1)
    role = lambda b: F.substring_index(b, "\n", 1)
    body = lambda b: F.substr(b, F.length(role(b)) + 2, F.length(b) - F.length(role(b)) - len(END) - 2)
    return F.transform(blocks, lambda b: F.struct(_role_in(role(b)).alias("role"), unescaped(body(b)).alias("text")))


def format_report(log: DataFrame) -> DataFrame:
    """For each conversation of a log, what its training text holds when it is read back.

    ``n_turns``; ``turns_sha256`` over role and text of each turn, each followed
    by a line feed; ``loss_chars`` and ``loss_sha256`` of all text that a model
    learns to write; ``formatted_chars`` of the training text.
    """
    formatted = rendered(final_messages(log)).select("conversation", "segments", training_text(F.col("segments")).alias("formatted"))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    read = formatted.select("conversation", turns_of(F.col("formatted")).alias("turns"), learned.alias("learned"),
                            F.length("formatted").cast("long").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conversation", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
