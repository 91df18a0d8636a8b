"""Words that belong together or to a corpus more than chance explains.

Both rankings compare observed with expected counts by a likelihood ratio
(G-squared), which also suits rare words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordsift.functions.text import WHITESPACE_VT, split_tokens
from wordsift.operators.ranking import top_k_per_group
from wordsift.session import attach_totals, broadcast_if_small, cut_lineage

#: Decimals that scores are rounded to before ranking, so that ties do not hang on the last bits.
DECIMALS = 4


def _evidence(observed: Column, expected: Column) -> Column:
    """One term of the likelihood ratio; nothing observed adds nothing."""
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(F.lit(0.0))


def _product(a: str, b: str) -> Column:
    """Exact product of two counts, which may exceed 64 bits."""
    return F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")


def neighbour_pairs(lines: DataFrame, separators: str = WHITESPACE_VT) -> DataFrame:
    """Every two neighbouring tokens of a line, in order: ``first_word``, ``second_word``."""
    tokens = lines.select(split_tokens("text", separators).alias("_tokens"))
    following = F.slice("_tokens", F.lit(2), F.greatest(F.size("_tokens"), F.lit(0)))
    pairs = tokens.select(F.inline(F.arrays_zip("_tokens", following)).alias("first_word", "second_word"))
    return pairs.where(F.col("second_word").isNotNull())


def collocations(pairs: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` pairs of neighbours that most exceed chance: ``rank, first_word, second_word, cnt, score``.

    ``pairs`` has one row per occurrence.  The score compares how often the pair
    occurs with how often its words begin and end pairs.  Pairs seen no more often
    than expected are left out.
    """
    # Read four times.  Written first, the joins can also split a word with very many neighbours.
    counts = cut_lineage(pairs.groupBy("first_word", "second_word").agg(F.count("*").alias("cnt")))
    starts = cut_lineage(counts.groupBy("first_word").agg(F.sum("cnt").alias("_r")))
    ends = cut_lineage(counts.groupBy("second_word").agg(F.sum("cnt").alias("_c")))
    total = counts.agg(F.sum("cnt").alias("_n"))
    joined = counts.join(broadcast_if_small(starts), "first_word").join(broadcast_if_small(ends), "second_word")
    cells = attach_totals(joined, total).where(_product("cnt", "_n") > _product("_r", "_c"))

    o, r, c, n = (F.col(x).cast("double") for x in ("cnt", "_r", "_c", "_n"))
    score = 2 * (
        _evidence(o, r * c / n)
        + _evidence(r - o, r * (n - c) / n)
        + _evidence(c - o, (n - r) * c / n)
        + _evidence(n - r - c + o, (n - r) * (n - c) / n)
    )
    order = [F.col("score").desc(), F.col("first_word").asc(), F.col("second_word").asc()]
    best = cells.select("first_word", "second_word", "cnt", F.round(score, DECIMALS).alias("score")).orderBy(*order).limit(max(int(k), 0))
    # The window runs over the k rows left by the limit.
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "first_word", "second_word", "cnt", "score")


def corpus_keywords(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words that most set each corpus apart from all others: ``corpus, rank, word, cnt, score``.

    ``counts`` is a word-by-corpus table (``corpus, word, cnt``).  Each corpus is
    compared with the sum of the others, taken from totals, so corpora are never
    paired.  Only words that are more frequent in the corpus than elsewhere are listed.
    """
    counts = cut_lineage(counts)
    sizes = counts.groupBy("corpus").agg(F.sum("cnt").alias("_size"))
    everywhere = F.sum("cnt").over(Window.partitionBy("word"))  # at most one row per corpus
    joined = counts.withColumn("_word", everywhere).join(broadcast_if_small(sizes), "corpus")
    joined = attach_totals(joined, counts.agg(F.sum("cnt").alias("_all")))
    joined = joined.withColumn("_else", F.col("_word") - F.col("cnt")).withColumn("_rest", F.col("_all") - F.col("_size"))
    a, b, size, rest, word, all_words = (F.col(x).cast("double") for x in ("cnt", "_else", "_size", "_rest", "_word", "_all"))
    score = 2 * (_evidence(a, size * (word / all_words)) + _evidence(b, rest * (word / all_words)))
    more = joined.where(_product("cnt", "_rest") > _product("_else", "_size"))
    scored = more.select("corpus", "word", "cnt", F.round(score, DECIMALS).alias("score"))
    ranked = top_k_per_group(scored, ["corpus"], [F.col("score").desc(), F.col("word").asc()], k)
    return ranked.select("corpus", "rank", "word", "cnt", "score")
