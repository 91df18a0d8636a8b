"""Word counts and the common-words score.

Every aggregate here is algebraic (counts and sums), so Spark combines rows
map-side before the shuffle: a word that makes up a third of all tokens costs
one partial row per task, not a third of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def word_count(tokens: DataFrame, by: Sequence[str] = (), word_col: str = "word") -> DataFrame:
    """Occurrences per word (and per ``by`` group): ``*by, word, cnt``."""
    keys = [*by, word_col]
    return tokens.groupBy(*keys).agg(F.count("*").alias("cnt"))


def merge_word_counts(partials: DataFrame | Sequence[DataFrame]) -> DataFrame:
    """Sum count tables (``word, cnt``) from separate shards or runs into one.

    Sums are taken in 128-bit decimals and must fit in 64 bits again; a total
    that does not fit is reported as NULL rather than wrapping around.
    """
    if not isinstance(partials, DataFrame):
        parts = list(partials)
        if not parts:
            raise ValueError("no count tables to merge")
        merged = parts[0].select("word", "cnt")
        for p in parts[1:]:
            merged = merged.unionByName(p.select("word", "cnt"))
    else:
        merged = partials.select("word", "cnt")
    return merged.groupBy("word").agg(
        F.sum(F.col("cnt").cast("decimal(38,0)")).try_cast("bigint").alias("cnt")
    )


def count_by_source(tagged_tokens: DataFrame) -> DataFrame:
    """Per word, kept occurrences in source 1 (``cnt_a``) and in any other source (``cnt_b``), in one pass."""
    return tagged_tokens.groupBy("word").agg(
        F.count_if(F.col("src") == 1).alias("cnt_a"),
        F.count_if(F.col("src") != 1).alias("cnt_b"),
    )


def common_words(per_source: DataFrame) -> DataFrame:
    """Words present in both sources, scored by the smaller count: ``word, cnt``.

    This is the multiplicity of the word in the bag intersection of the two
    token collections, and it is symmetric in the sources.
    """
    return per_source.where((F.col("cnt_a") > 0) & (F.col("cnt_b") > 0)).select(
        "word", F.least("cnt_a", "cnt_b").alias("cnt")
    )


def common_words_outer(per_source: DataFrame) -> DataFrame:
    """Smaller count for every word of either source; a missing side counts 0."""
    return per_source.select(
        "word", F.least(F.coalesce("cnt_a", F.lit(0)), F.coalesce("cnt_b", F.lit(0))).cast("bigint").alias("cnt")
    )


def common_words_of_counts(a: DataFrame, b: DataFrame) -> DataFrame:
    """Common words of two count tables that are already aggregated (inner join on word)."""
    return (
        a.select("word", F.col("cnt").alias("cnt_a"))
        .join(b.select("word", F.col("cnt").alias("cnt_b")), "word")
        .transform(common_words)
    )


def words_by_count(scored: DataFrame, buckets: int = 64) -> DataFrame:
    """One row per score with all words of that score, sorted by UTF-8 bytes: ``cnt, words``.

    A low score may hold most of the vocabulary, so the words are first
    gathered and sorted in ``buckets`` sub-lists per score (spread over many
    tasks by a hash of the word), then the sorted runs are concatenated and
    merged; Spark's array sort is a merge sort that takes sorted runs in
    linear passes.  The output row for such a score is as large as its word
    list by definition.
    """
    salted = scored.select("cnt", "word", (F.abs(F.xxhash64("word")) % buckets).alias("_b"))
    runs = salted.groupBy("cnt", "_b").agg(F.array_sort(F.collect_list("word")).alias("_run"))
    return runs.groupBy("cnt").agg(F.array_sort(F.flatten(F.collect_list("_run"))).alias("words"))
