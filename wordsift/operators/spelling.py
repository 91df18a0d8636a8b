"""Likely misspellings: rare words one typing slip away from a much more frequent one.

Words are compared through what remains when one character is left out.  Two
words one slip apart always share such a remainder (or one is the other's), so a
join on remainders finds all pairs and never compares a word with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsift.session import cut_lineage

#: At least five letters, all of them lower case.
WORD_PATTERN = r"^\p{Ll}{5,}\z"


def _remainders(words: DataFrame) -> DataFrame:
    """Each word under itself (``place`` 0) and under what is left without its character at ``place``."""

    def without(place: Column) -> Column:
        left = F.concat(F.substr("word", F.lit(1), place - 1), F.substr("word", place + 1))
        return F.struct(F.when(place == 0, F.col("word")).otherwise(left).alias("key"), place.alias("place"), F.when(place > 0, F.substr("word", place, F.lit(1))).alias("gone"))

    parts = F.transform(F.sequence(F.lit(0), F.length("word")), without)
    return words.select("word", "cnt", F.inline(parts).alias("key", "place", "gone"))


def spelling_variants(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """``variant, variant_cnt, word, word_cnt`` from word counts (``word, cnt``).

    A slip inserts, removes or replaces one character, or swaps two neighbours.
    The other word must be at least ``ratio`` times as frequent; of several the most
    frequent counts, then the first in UTF-8 order.
    """
    words = cut_lineage(counts.where(F.col("word").rlike(WORD_PATTERN)).select("word", "cnt"))
    most = words.agg(F.max("cnt")).first()[0] or 0
    rare = _remainders(words.where(F.col("cnt") * ratio <= most))
    frequent = _remainders(words.where(F.col("cnt") >= ratio))
    frequent = frequent.select("key", *[F.col(c).alias(f"_{c}") for c in ("word", "cnt", "place", "gone")])

    pairs = rare.join(frequent, "key").where(F.col("_cnt") >= F.col("cnt") * ratio)
    one_longer = (F.col("place") == 0) != (F.col("_place") == 0)
    replaced = (F.col("place") > 0) & (F.col("place") == F.col("_place"))
    swapped = (F.abs(F.col("place") - F.col("_place")) == 1) & (F.col("gone") == F.col("_gone"))
    pairs = pairs.where((F.col("word") != F.col("_word")) & (one_longer | replaced | swapped))
    best = pairs.groupBy("word", "cnt").agg(F.min(F.struct((-F.col("_cnt")).alias("less"), F.col("_word").alias("word"))).alias("best"))
    return best.select(F.col("word").alias("variant"), F.col("cnt").alias("variant_cnt"), F.col("best.word").alias("word"), (-F.col("best.less")).alias("word_cnt"))
