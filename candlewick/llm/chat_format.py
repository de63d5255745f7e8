"""Formatting stored chat turns as training text with a loss mask.

A conversation becomes one text of blocks, one block for each run of turns by
the same role::

    <|im_start|>role<|im_sep|>first turn<|im_sep|>next turn of that role<|im_end|>

The text is kept as segments, each with a flag that tells whether the model
is trained to produce it: joined, they are the formatted text; the flags are
its loss mask. Everything is done with Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: Role whose turns the model learns to write.
LEARNED_ROLE = "assistant"

#: What follows the first character of the strings that this or another chat
#: template treats as control tokens: <|...|>, <s>, </s>, <<SYS>>, <</SYS>>,
#: [INST] and [/INST].
_CONTROL = r"(?=\||/?s>|</?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    """Break every control string by a backslash after its first character.

    A string that already has backslashes there gets one more, so
    :func:`unescape` restores any text exactly.
    """
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2")


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text",
                         learned: str = LEARNED_ROLE) -> DataFrame:
    """One row per conversation: its id, ``segments`` and ``formatted`` text.

    Turns are taken in the order of their number, then role and text, so
    ties and repeated rows (which are kept) have a fixed order; a missing
    number comes first. A null text or role is an empty one. Turns without a
    conversation id form one conversation. Other columns are ignored. All
    turns of a conversation become one text and so must fit into one row.
    """
    def segment(value, trained=F.lit(False)) -> Column:
        return F.struct(value.alias("text"), trained.alias("trained"))

    said = F.struct(F.col(f"`{turn}`").alias("turn"),
                    F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"),
                    F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    rows = (turns.select(F.col(f"`{conversation}`").alias(conversation), said.alias("said"))
                 .groupBy(conversation).agg(F.array_sort(F.collect_list("said")).alias("turns")))
    # Positions at which another role takes over; each block ends at the next one.
    rows = rows.withColumn("starts", F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i).role != F.get("turns", i - 1).role)))
    rows = rows.withColumn("blocks", F.transform("starts", lambda start, k: F.struct(
        F.get("turns", start).role.alias("role"),
        F.slice("turns", start + 1,
                F.coalesce(F.get("starts", k + 1), F.size("turns")) - start).alias("turns"))))
    rows = rows.withColumn("segments", F.flatten(F.transform("blocks", lambda block: F.concat(
        F.array(segment(F.concat(F.lit(START), escape(block.role)))),
        F.flatten(F.transform(block.turns, lambda t: F.array(
            segment(F.lit(SEPARATOR)), segment(escape(t.text), block.role == learned)))),
        F.array(segment(F.lit(END)))))))
    return rows.select(conversation, "segments",
                       F.array_join("segments.text", "").alias("formatted"))


def parse_formatted(formatted: Column) -> Column:
    """The turns (role and text) of a formatted conversation, in order."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        parts = F.split(F.regexp_replace(block, r"<\|im_end\|>\z", ""), r"<\|im_sep\|>")
        return F.transform(F.slice(parts, 2, F.size(parts)), lambda t: F.struct(
            unescape(parts[0]).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def trained_text(segments: str = "segments") -> Column:
    """What the loss mask covers, as the model should write it."""
    own = F.filter(segments, lambda s: s.trained)
    return F.array_join(F.transform(own, lambda s: unescape(s.text)), "")


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Turns and masked text of every conversation, read back from its formatted text."""
    rows = format_conversations(turns).withColumn("turns", parse_formatted(F.col("formatted")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text,
                                                                F.lit("\n"))), "")
    return (rows.withColumn("trained", trained_text())
                .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                        F.sha2(told, 256).alias("turns_sha256"),
                        F.length("trained").cast("long").alias("loss_chars"),
                        F.sha2("trained", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars")))
