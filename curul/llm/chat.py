"""Formatting conversations for training, in Spark expressions only.

The template marks each block of adjacent turns with the same role::

    <|im_start|>user
    text<|im_sep|>text of the next turn by the same role<|im_end|>

A string that a chat model could take for control (the markers above, ``<s>``,
``</s>``, ``[INST]``, ``[/INST]``) is escaped inside texts by a backslash after
its first character, one more than it had, so every conversation can be read
back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, PART, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
CONTROL = r"(?=\|im_(?:start|sep|end)\|>|/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, r"$1$2")


def format_chats(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``id_col``, ``formatted`` and ``segments``.

    ``segments`` cut the formatted text into pieces with a flag ``loss``, which
    is true for the texts of the role to train on and false for everything else;
    joined together they are the formatted text. Turns are ordered by number,
    those without a number last; ties go by role and text, and repeated rows
    stay. Null roles and texts count as empty. A null id is a conversation too.
    """
    rows = turns.select(
        F.col(id_col).alias("id"),
        F.struct(
            F.col(turn_col).isNull().alias("late"), F.col(turn_col).alias("turn"),
            F.url_encode(F.coalesce(role_col, F.lit(""))).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"),
        ).alias("t"),
    )
    chats = rows.groupBy("id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    role = lambda i: F.get(F.col("t"), i)["role"]

    def pieces(turn: Column, i: Column) -> Column:
        goes_on = lambda other: F.coalesce(role(other) == turn["role"], F.lit(False))
        opening = F.when(goes_on(i - 1), PART).otherwise(F.concat(F.lit(START), turn["role"], F.lit("\n")))
        closing = F.when(goes_on(i + 1), "").otherwise(END)
        segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            segment(opening, F.lit(False)),
            segment(escaped(turn["text"]), turn["role"] == F.url_encode(F.lit(trained_role))),
            segment(closing, F.lit(False)),
        )

    cut = chats.select("id", F.flatten(F.transform("t", pieces)).alias("segments"))
    return cut.select(
        F.col("id").alias(id_col), F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments"
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda b: b != "")
    start = len(START) + 1

    def turns(block: Column) -> Column:
        role = F.regexp_extract(block, r"^<\|im_start\|>([^\n]*)\n", 1)
        body = F.substr(block, F.length(role) + start + 1)
        return F.transform(
            F.split(body, r"<\|im_sep\|>"), lambda text: F.struct(F.url_decode(role).alias("role"), unescaped(text).alias("text"))
        )

    return F.flatten(F.transform(blocks, turns))


def read_trained(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def chat_digests(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Format conversations, read them back and digest what was read: number of
    turns, SHA-256 of all roles and texts, length and SHA-256 of the text that
    carries loss, and length of the formatted text. Two digests are equal only
    if the training text is."""
    read = format_chats(turns, id_col).select(
        id_col, "formatted", read_turns(F.col("formatted")).alias("turns"), read_trained(F.col("segments")).alias("trained")
    )
    flat = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        id_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(flat, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
