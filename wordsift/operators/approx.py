"""Sketches: distinct words, heavy hitters and frequency percentiles in bounded memory.

* Distinct words use a Theta sketch per group (``theta_sketch_agg``).  Below
  its nominal size the sketch keeps every hash and is exact; above it the
  relative standard error is ``1 / sqrt(2**lg_nom_entries)``.  Hashing is
  seeded, so the estimate is the same on every run.
* Heavy hitters use Spark's mergeable frequent-items sketches: partitions are
  summarised in a few dozen groups, then merged, so no task holds more than one
  sketch at a time and no word is shuffled.
* Percentiles use Spark's ``percentile_approx`` (Greenwald-Khanna summaries,
  merged map-side) over exact per-word counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_words(tokens: DataFrame, by: str = "corpus", lg_nom_entries: int = 14) -> DataFrame:
    """``by, n_words_est``: estimated distinct words per group (exact below 2**lg_nom_entries)."""
    sketch = tokens.groupBy(by).agg(F.theta_sketch_agg("word", lg_nom_entries).alias("_s"))
    return sketch.select(by, F.theta_sketch_estimate("_s").cast("bigint").alias("n_words_est"))


def approx_top_words(tokens: DataFrame, support: float = 0.001, exclude_below: float = 0.0005) -> DataFrame:
    """Heavy hitters ``word, cnt_est``.

    Every word with count >= ``support * N`` is returned, none below
    ``exclude_below * N``, and each estimate is within
    ``(support - exclude_below) / 2 * N`` of the true count, N being the
    number of tokens.  Memory per task is bounded by the number of counters.
    """
    if not 0 < exclude_below < support:
        raise ValueError("need 0 < exclude_below < support")
    eps = (support - exclude_below) / 2
    tracked = math.ceil(3.5 / eps)  # a sketch of so many items errs by at most eps * N
    most = math.ceil(1 / exclude_below)  # no more words can be that frequent
    partial = tokens.groupBy(F.pmod(F.spark_partition_id(), F.lit(64)).alias("_group")).agg(
        F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("_sketch"), F.count("word").alias("_n")
    )
    # The constant key gives no row, instead of an error, where there are no tokens.
    merged = partial.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(_sketch), {most})").alias("_top"), F.sum("_n").alias("_n")
    )
    found = merged.select("_n", F.inline("_top").alias("word", "cnt_est"))
    return found.where(F.col("word").isNotNull() & (F.col("cnt_est") >= F.lit(support - eps) * F.col("_n"))).select("word", "cnt_est")


def approx_count_percentiles(
    counts: DataFrame, by: str = "corpus", percentiles=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles of per-word counts per group: ``by, p50, p90, p99``."""
    names = [f"p{round(p * 100)}" for p in percentiles]
    pct = F.percentile_approx("cnt", list(percentiles), accuracy)
    agg = counts.groupBy(by).agg(pct.alias("_p"))
    return agg.select(by, *[F.col("_p")[i].cast("bigint").alias(n) for i, n in enumerate(names)])
