"""Rebuilding conversations from their event logs and rendering them for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Stands for a line break in a role, which would end the header.
BREAK = "<|n|>"
#: Kinds of event that replace what a message held before.
RESETS = ("message", "edit", "regenerate")


def escaped(text: Column) -> Column:
    r"""Text without ``<|``: one backslash more in every ``<|``, ``<\|``, ``<\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    r"""The inverse of :func:`escaped`: one backslash less in every ``<\|``, ``<\\|`` and so on."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def fold_messages(events: DataFrame) -> DataFrame:
    """``conversation, seq, message, role, text``: one row for each message that the log leaves.

    ``events`` has ``conversation, seq, message, kind, role, text``.  A
    ``message`` or ``edit`` event sets a message's text, ``regenerate`` starts
    it over with the text it carries (usually none), any other kind (``delta``)
    appends.  Events apply by ``seq``, then kind and text, so ties give one
    result.  A message stands where its first event stood and has the first
    role given.  NULL texts are empty, NULL roles the empty role.

    Grouping is by message, so a long conversation is spread over tasks; a
    message that is one event, as most are, costs a row.
    """
    order = F.struct("seq", F.when(F.col("kind").isin(*RESETS), 0).otherwise(1).alias("late"), "kind", "text")
    log = events.select("conversation", "message", "seq", "role", order.alias("event"), F.col("kind").isin(*RESETS).alias("reset"))
    grouped = log.groupBy("conversation", "message").agg(
        F.min("seq").alias("seq"),
        F.min_by("role", F.when(F.col("role").isNotNull(), F.col("event"))).alias("role"),
        F.max(F.when(F.col("reset"), F.col("event"))).alias("last"),
        F.array_sort(F.collect_list("event")).alias("log"),
    )
    live = F.filter("log", lambda e: F.col("last").isNull() | (e >= F.col("last")))
    text = F.array_join(F.transform(live, lambda e: F.coalesce(e["text"], F.lit(""))), "")
    return grouped.select("conversation", "seq", "message", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))


def render(messages: DataFrame, trained: str = "assistant") -> DataFrame:
    """``conversation``, ``formatted`` and ``segments`` for every conversation.

    Each message is a header with its role, the escaped text and an end mark.
    ``segments`` cuts ``formatted`` into pieces, in order and without gaps;
    ``loss`` marks those a model is trained on: the texts of role ``trained``.
    Messages stand by ``seq``, then ``message``.
    """
    role = F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(BREAK))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    pieces = F.array(
        piece(F.concat(F.lit(START), role, F.lit("\n")), F.lit(False)),
        piece(escaped(F.col("text")), F.col("role") == trained),
        piece(F.lit(END + "\n"), F.lit(False)),
    )
    turns = messages.select("conversation", F.struct("seq", "message", pieces.alias("pieces")).alias("turn"))
    whole = turns.groupBy("conversation").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    whole = whole.select("conversation", F.flatten("turns.pieces").alias("segments"))
    return whole.select("conversation", F.array_join("segments.text", "").alias("formatted"), "segments")


def parsed(formatted: Column) -> Column:
    """The messages of a rendered conversation as ``array<struct<role, text>>``, with nothing escaped."""
    turns = F.split(formatted, r"<\|im_end\|>\n", -1)

    def message(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        role = unescaped(F.replace(F.substring(header, len(START) + 1, 2**31 - 1), F.lit(BREAK), F.lit("\n")))
        return F.struct(role.alias("role"), unescaped(F.substr(turn, F.length(header) + 2)).alias("text"))

    return F.transform(F.slice(turns, 1, F.size(turns) - 1), message)


def format_log(rows: DataFrame) -> DataFrame:
    """Render a table of finished turns (``conv_id, turn, role, text``), each row a message of its own.

    Rows stand by ``turn``, NULL first; rows of the same turn stay in the order they are read in.
    """
    events = rows.select(
        F.col("conv_id").alias("conversation"), F.col("turn").alias("seq"), F.monotonically_increasing_id().alias("message"),
        F.lit("message").alias("kind"), "role", "text",
    )
    return render(fold_messages(events))


def digests(rendered: DataFrame) -> DataFrame:
    """Per conversation: turns, loss text and length, all read back from what :func:`render` wrote."""
    turn = lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n"))
    loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    read = rendered.select("conversation", "formatted", parsed(F.col("formatted")).alias("turns"), F.array_join(loss, "").alias("loss"))
    return read.select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", turn), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
