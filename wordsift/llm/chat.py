"""Chat transcripts for training, with control marks, reversible escapes and a loss mask.

``<|turn|>role<|text|>text<|end|>``, where neighbouring turns of one role share
a block and are set apart by ``<|next|>``.  Strings inside texts that would read
as control marks of this or other common templates get a backslash after their
first character; existing backslashes there are kept by adding one more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    """A text in which no control mark can be read."""
    return F.regexp_replace(text, r"(<|\[)(\\*)(\||/?s>|/?INST\])", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(<|\[)\\(\\*)(\||/?s>|/?INST\])", "$1$2$3")


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` from rows (conv_id, turn, role, text).

    Returns ``formatted``, the transcript, and ``segments``, the same string cut
    into pieces of ``text`` with ``loss``: true where a model should learn, which
    is the texts of ``learn_role`` without any mark.  Turns are ordered by turn
    (null first), then role and text; repeated rows stay.  Null roles and texts
    count as empty.  A null conv_id forms one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def pieces(t: Column, i: Column) -> Column:
        before = F.get(F.col("turns"), i - 1)
        after = F.get(F.col("turns"), i + 1)
        opening = F.when((i > 0) & (before["role"] == t["role"]), F.lit(NEXT)).otherwise(
            F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT))
        )
        closing = F.when(after["role"] == t["role"], F.lit("")).otherwise(F.lit(END))
        return F.array(
            F.struct(opening.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(t["text"]).alias("text"), (t["role"] == learn_role).alias("loss")),
            F.struct(closing.alias("text"), F.lit(False).alias("loss")),
        )

    cut = sorted_turns.select("conv_id", F.filter(F.flatten(F.transform("turns", pieces)), lambda s: s["text"] != "").alias("segments"))
    return cut.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def parse(formatted: Column) -> Column:
    """The turns of a transcript, read back as an array of (role, text)."""
    blocks = F.slice(F.split(formatted, r"<\|turn\|>"), 2, 1 << 30)

    def turns(block: Column) -> Column:
        parts = F.split(F.regexp_replace(block, r"<\|end\|>$", ""), r"<\|text\|>")
        texts = F.split(parts[1], r"<\|next\|>")
        return F.transform(texts, lambda t: F.struct(unescape(parts[0]).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, without escapes."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
