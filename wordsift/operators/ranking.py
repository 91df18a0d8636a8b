"""Orderings, top-k and ranked groups of word counts.

Orders compare words by UTF-8 bytes (Spark's string order), so ``Z`` sorts
before ``a``; with ``utf16=True`` ties are broken by UTF-16 code units
instead, which only differs for characters above U+FFFF meeting ones in
U+E000..U+FFFF.

Plan shapes: a global top-k is ``TakeOrderedAndProject`` (k rows per task,
then k rows merged); a per-group top-k is a rank window behind Spark's
``WindowGroupLimit``, which keeps at most k rows per group and task before the
shuffle; full orders use the distributed numbering of
:mod:`wordsift.operators.numbering`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordsift.functions.text import utf16_key
from wordsift.operators.numbering import number_rows
from wordsift.session import broadcast_if_small, cut_lineage


def count_order(utf16: bool = False, cnt_col: str = "cnt", word_col: str = "word") -> list[Column]:
    """Score descending, then word ascending."""
    word_key = utf16_key(word_col) if utf16 else F.col(word_col)
    return [F.col(cnt_col).desc(), word_key.asc()]


def sort_by_word(counts: DataFrame) -> DataFrame:
    """``pos, word, cnt`` numbered in word order (UTF-8 bytes)."""
    return number_rows(counts, [F.col("word").asc()]).select("pos", "word", "cnt")


def sort_by_count(counts: DataFrame, utf16: bool = False) -> DataFrame:
    """``pos, word, cnt`` numbered by score descending, then word."""
    return number_rows(counts, count_order(utf16)).select("pos", "word", "cnt")


def top_k_words(counts: DataFrame, k: int, utf16: bool = False) -> DataFrame:
    """First ``k`` rows by score descending then word, cutting through ties: ``cnt, word``.

    ``k <= 0`` gives no rows.
    """
    return counts.orderBy(*count_order(utf16)).limit(max(int(k), 0)).select("cnt", "word")


def top_count_levels(counts: DataFrame, k: int) -> DataFrame:
    """All words whose score is among the ``k`` highest distinct scores: ``word, cnt``.

    The k top scores are found with a partial-aggregated distinct and a
    top-k; that table has at most k rows and is semi-joined back.
    """
    if k <= 0:
        return counts.select("word", "cnt").limit(0)
    # The scores are read twice (levels, then the semi join): materialise once.
    counts = cut_lineage(counts.select("word", "cnt"))
    levels = counts.select("cnt").distinct().orderBy(F.col("cnt").desc()).limit(int(k))
    return counts.join(broadcast_if_small(levels, max(int(k), 1)), "cnt", "left_semi").select("word", "cnt")


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Up to ``k`` rows per group in ``order_by`` order, numbered 1..k in ``rank_col``.

    ``row_number() <= k`` lets Spark insert a partial ``WindowGroupLimit``
    before the shuffle, so a hot group sends at most k rows per task.
    """
    if k <= 0:
        return df.withColumn(rank_col, F.lit(0).cast("int")).limit(0)
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
