"""Training chats from an event log: messages are put together from what was streamed,
edited and regenerated, then rendered in one chat template with a loss mask.

The log is shuffled once, by conversation; every later step works within that
partitioning. A conversation's text is one value in the end, so its events must fit
into a task's memory, as the rendered chat does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: A backslash goes into every "<|", with or without backslashes between the two, so
#: that no text holds a control string and each escaped text has one source.
_PLAIN, _ESCAPED = r"<(\\*)\|", r"<\\(\\*)\|"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _PLAIN, r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, r"<$1|")


def final_messages(events: DataFrame) -> DataFrame:
    """The messages that stand after all events: ``conv_id``, ``message``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``seq`` (order), ``kind``, ``message`` (an integer that
    grows along the conversation), ``role`` and ``text``. Kinds: ``message`` sets a
    message's text, ``delta`` appends to it, ``edit`` replaces it, and ``regenerate``
    discards it and all later messages of the time and starts it anew. The role is the
    last one given. NULL texts are empty. Events of one ``seq`` are ordered by message,
    kind and text; repeated events each count. Texts of any length stay whole; no events
    give no messages, and other columns are ignored.
    """
    order = [F.col(c) for c in ("seq", "message", "kind", "text")]
    talk = Window.partitionBy("conv_id").orderBy(*order)
    line = Window.partitionBy("conv_id", "message")
    events = events.select("conv_id", "seq", "kind", "message", "role", F.coalesce("text", F.lit("")).alias("text"))
    role = F.max_by("role", F.when(F.col("role").isNotNull(), F.col("at"))).over(line)
    placed = events.withColumn("at", F.row_number().over(talk)).withColumn("role", role)
    # The lowest message regenerated later on: all after it are gone, the message
    # itself goes on from its last start.
    later = talk.rowsBetween(1, Window.unboundedFollowing)
    redone = F.min(F.when(F.col("kind") == "regenerate", F.col("message"))).over(later)
    standing = placed.withColumn("redone", redone).where("redone is null or message < redone")
    begun = F.max(F.when(F.col("kind") != "delta", F.col("at"))).over(line)
    parts = standing.withColumn("begun", begun).where("begun is null or at >= begun")
    return (parts.groupBy("conv_id", "message")
            .agg(F.first("role").alias("role"),
                 F.array_sort(F.collect_list(F.struct("at", "text"))).alias("parts"))
            .select("conv_id", "message", "role", F.array_join("parts.text", "").alias("text")))


def format_chats(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``, the start
    and end (code points, end exclusive) of each text of ``trained_role``.

    Roles are escaped like texts, and their line breaks too. A NULL role is empty.
    """
    role = F.regexp_replace(F.regexp_replace(escape(F.coalesce("role", F.lit(""))), r"\\", r"\\\\"), "\n", r"\\n")
    head = F.concat(F.lit(START), role, F.lit("\n"))
    turns = messages.select("conv_id", "message", (F.coalesce("role", F.lit("")) == trained_role).alias("trained"),
                            head.alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(END)
    start = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head")
    turns = turns.withColumn("start", start)
    chat = F.array_sort(F.collect_list(F.struct("message", F.concat("head", "body", F.lit(END)).alias("turn"))))
    spans = F.array_sort(F.collect_list(F.when(F.col("trained"), F.struct("start", (F.col("start") + F.length("body")).alias("end")))))
    return turns.groupBy("conv_id").agg(F.array_join(chat["turn"], "").alias("formatted"), spans.alias("loss_spans"))


def read_chats(chats: DataFrame) -> DataFrame:
    """What a reader gets back from ``format_chats``: ``conv_id``, ``turns`` (role and
    text, in order), ``loss_texts`` (the texts under the loss mask) and ``formatted``."""
    def turn(part: Column) -> Column:
        at = F.instr(part, "\n")
        role = F.regexp_replace(F.substring(part, F.lit(1), at - 1), r"(?<!\\)((?:\\\\)*)\\n", "$1\n")
        return F.struct(unescape(F.regexp_replace(role, r"\\\\", r"\\")).alias("role"),
                        unescape(F.substring(part, at + 1, F.length(part) - at - len(END))).alias("text"))

    marked = F.split("formatted", r"<\|im_start\|>")
    turns = F.transform(F.slice(marked, F.lit(2), F.size(marked)), turn)
    loss = F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return chats.select("conv_id", "formatted", turns.alias("turns"), loss.alias("loss_texts"))


def chat_digests(messages: DataFrame) -> DataFrame:
    """Counts and hashes of formatted chats, all taken from the output read back:
    ``n_turns``, ``turns_sha256`` (role, line break, text, line break of each turn),
    ``loss_chars``, ``loss_sha256`` and ``formatted_chars``."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss_texts", "")
    return read_chats(format_chats(messages)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def turns_as_events(turns: DataFrame) -> DataFrame:
    """A finished chat table (``conv_id``, ``turn``, ``role``, ``text``) as an event log:
    every row is a message of its own. Rows of one turn are ordered by role and text."""
    at = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return turns.select("conv_id", at.alias("seq"), F.lit("message").alias("kind"), at.alias("message"), "role", "text")
