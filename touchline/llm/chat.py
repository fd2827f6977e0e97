"""Conversations as training text, with the part that the loss is taken on.

Each run of turns by one role becomes one message::

    <|im_start|>role
    text<|im_part|>next text of the same role<|im_end|>

A text may itself hold such marks. Every ``<|`` inside a role or a text gets a
backslash between its two characters (and ``<\\|`` one more, and so on), so no
text can open or close a message, and the reverse step restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, PART, END, NEWLINE = "<|im_start|>", "<|im_part|>", "<|im_end|>\n", "<|im_newline|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _segment(text: Column, trained: Column) -> Column:
    return F.struct(text.alias("text"), trained.alias("trained"))


def _message(turns: Column) -> Column:
    """Segments of one message, from the adjacent turns that it merges."""
    role = turns[0]["role"]
    texts = F.transform(turns, lambda turn, i: F.array(
        _segment(F.when(i == 0, F.concat(F.lit(START), role, F.lit("\n"))).otherwise(PART), F.lit(False)),
        _segment(turn["text"], role == TRAINED_ROLE)))
    return F.concat(F.flatten(texts), F.array(_segment(F.lit(END), F.lit(False))))


def format_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, ``segments`` and ``formatted``.

    ``segments`` are pieces of text in order, each with a flag ``trained``
    that is true for what the assistant says; ``formatted`` is their
    concatenation. Turns are ordered by ``turn``, those without a number
    first, equal numbers by role and then text; repeated rows are turns of
    their own. A null text or role is an empty one, and rows without a
    conversation id form one conversation. No rows give no conversations.
    Other columns are not read. A conversation has to fit in one string.
    """
    turns = rows.select(
        F.col(conversation).alias("conversation"),
        F.struct(
            F.col(turn).alias("turn"),
            F.replace(escape(F.coalesce(F.col(role), F.lit(""))), F.lit("\n"), F.lit(NEWLINE)).alias("role"),
            escape(F.coalesce(F.col(text), F.lit(""))).alias("text")).alias("turn"),
    ).groupBy("conversation").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    firsts = turns.withColumn("firsts", F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", F.greatest(i - 1, F.lit(0)))["role"])))
    messages = firsts.withColumn("messages", F.transform("firsts", lambda first, k: F.slice(
        "turns", first + 1, F.coalesce(F.get("firsts", k + 1), F.size("turns")) - first)))
    return messages.select(
        F.col("conversation").alias(conversation),
        F.flatten(F.transform("messages", _message)).alias("segments"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made from."""
    def turns(message: Column) -> Column:
        role = F.substring_index(message, "\n", 1)
        body = F.substring(message, F.length(role) + 2, F.length(message) - F.length(role) - 1 - len(END))
        return F.transform(F.split(body, r"<\|im_part\|>"), lambda part: F.struct(
            unescape(F.replace(role, F.lit(NEWLINE), F.lit("\n"))).alias("role"), unescape(part).alias("text")))

    messages = F.split(formatted, r"<\|im_start\|>")
    return F.flatten(F.transform(F.slice(messages, 2, F.greatest(F.size(messages) - 1, F.lit(0))), turns))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation, as digests.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn;
    ``loss_sha256`` all text that the loss is taken on, as it was before
    formatting.
    """
    read = format_conversations(rows).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["trained"]),
                                 lambda s: unescape(s["text"])), "").alias("loss"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
