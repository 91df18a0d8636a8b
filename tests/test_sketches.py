"""Sketch-based queries against exact answers computed here."""

import random
from collections import Counter

from pyspark.sql import functions as F

from wordsift.operators.approx import approx_count_percentiles, approx_distinct_words, approx_top_words


def test_distinct_is_exact_below_the_sketch_size_and_close_above(spark):
    rows = [("small", f"w{i % 700}") for i in range(5000)] + [("big", f"v{i}") for i in range(60000)]
    df = spark.createDataFrame(rows, "corpus string, word string").repartition(6)
    got = {r["corpus"]: r["n_words_est"] for r in approx_distinct_words(df).collect()}
    assert got["small"] == 700
    assert abs(got["big"] - 60000) <= 0.05 * 60000
    again = {r["corpus"]: r["n_words_est"] for r in approx_distinct_words(df).collect()}
    assert again == got


def test_heavy_hitters_bounds_on_skewed_words(spark):
    rnd = random.Random(3)
    # Zipf-like made-up vocabulary: a few words dominate, a long tail is rare.
    words = [f"w{int(rnd.paretovariate(1.1))}" for _ in range(60000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(5)
    n = len(words)
    truth = Counter(words)
    got = {r["word"]: r["cnt_est"] for r in approx_top_words(df).collect()}
    for w, c in truth.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0005 * n:
            assert w not in got
    for w, est in got.items():
        assert abs(est - truth[w]) <= 0.0005 * n


def test_percentiles_rank_error(spark):
    rnd = random.Random(5)
    counts = [(f"c{i % 3}", f"w{i}", rnd.randint(1, 1000)) for i in range(9000)]
    df = spark.createDataFrame(counts, "corpus string, word string, cnt bigint")
    got = {r["corpus"]: (r["p50"], r["p90"], r["p99"]) for r in approx_count_percentiles(df).collect()}
    for corpus, ps in got.items():
        values = sorted(c for k, _, c in counts if k == corpus)
        n = len(values)
        for p, v in zip((0.5, 0.9, 0.99), ps):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_heavy_hitters_with_no_tokens(spark):
    df = spark.createDataFrame([], "word string")
    assert approx_top_words(df.where(F.lit(False))).collect() == []


def test_heavy_hitters_among_more_words_than_a_sketch_holds(spark):
    # 300,000 rare made-up words beside three frequent ones.
    word = F.when(F.col("id") % 10 == 0, F.concat(F.lit("hot"), F.col("id") / 10 % 3)).otherwise(F.col("id").cast("string"))
    got = {r["word"]: r["cnt_est"] for r in approx_top_words(spark.range(0, 330_000, 1, 7).select(word.alias("word"))).collect()}
    assert sorted(got) == ["hot0.0", "hot1.0", "hot2.0"]
    assert all(abs(n - 11_000) <= 0.00025 * 330_000 for n in got.values())
