"""The common-words ranking on small inputs built here, including the awkward ones."""

import pytest
from pyspark.sql import functions as F

from wordsift.operators.counting import common_words, count_by_source, merge_word_counts, word_count
from wordsift.operators.ranking import top_count_levels, top_k_words
from wordsift.operators.tokenize import tokenize_regex
from wordsift.plans.jobs import rank_common_words


def ranked(spark, a, b, stop=(), k=10, utf16=False):
    rows = [(1, t) for t in (a if isinstance(a, list) else [a])] + [(2, t) for t in (b if isinstance(b, list) else [b])]
    tagged = spark.createDataFrame(rows, "src int, text string")
    stop_df = spark.createDataFrame([(w,) for w in stop], "word string")
    out = rank_common_words(tagged, stop_df, k, utf16=utf16).collect()
    return [(r["cnt"], r["word"]) for r in out]


CASES = [
    ("smaller count wins", "apple apple apple mango", "apple apple lemon", (), 10, [(2, "apple")]),
    ("length boundary", "pear peach", "pear peach", (), 10, [(1, "peach")]),
    ("case and punctuation", "Apple apple apple,", "Apple apple apple,", ("apple",), 10, [(1, "Apple"), (1, "apple,")]),
    ("tie at the cut", "mango apple Zebra", "Zebra mango apple", (), 2, [(1, "Zebra"), (1, "apple")]),
    ("numeric order", " ".join(["apple"] * 9 + ["mango"] * 10), " ".join(["apple"] * 9 + ["mango"] * 10), (), 10,
     [(10, "mango"), (9, "apple")]),
    ("whitespace runs", "  apple\t\tmango \n\n", "apple\fmango", (), 10, [(1, "apple"), (1, "mango")]),
    ("vertical tab splits", "apple\x0bmango", "apple mango", (), 10, [(1, "apple"), (1, "mango")]),
    ("no-break space does not", "apple\xa0mango", "apple mango", (), 10, []),
    ("empty side", "", "apple", (), 10, []),
    ("zero k", "apple", "apple", (), 0, []),
    ("negative k", "apple", "apple", (), -3, []),
    ("emoji length", "abc\U0001F600", "abc\U0001F600", (), 10, []),
    ("emoji order", "apple\U0001F600 apple～", "apple\U0001F600 apple～", (), 1, [(1, "apple～")]),
]


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_edge_cases(spark, case):
    _, a, b, stop, k, expected = case
    assert ranked(spark, a, b, stop, k) == expected


def test_null_side_gives_nothing(spark):
    tagged = spark.createDataFrame([(1, None), (2, "apple")], "src int, text string")
    stop = spark.createDataFrame([], "word string")
    assert rank_common_words(tagged, stop, 10).collect() == []


def test_utf16_mode_measures_and_orders_code_units(spark):
    assert ranked(spark, "abc\U0001F600", "abc\U0001F600", utf16=True) == [(1, "abc\U0001F600")]
    assert ranked(spark, "apple\U0001F600 apple～", "apple\U0001F600 apple～", k=1, utf16=True) == [
        (1, "apple\U0001F600")
    ]


def test_capitalised_stop_word_survives(spark):
    out = ranked(spark, "Hello World World", "Hello world World stuff", stop=("world", "stuff"))
    assert out == [(1, "Hello"), (1, "World")]


def _tokens(spark, rows):
    df = spark.createDataFrame(rows, "src int, text string")
    return tokenize_regex(df, keep=["src"], with_pos=False)


def test_common_words_is_symmetric_and_equals_bag_intersection(spark):
    # Made-up skewed text: one word makes up most tokens.
    a = ["alpha alpha alpha bravo charlie", "alpha delta delta", "echoes echoes"]
    b = ["alpha bravo bravo", "delta delta delta alpha", "foxtrot"]
    toks = _tokens(spark, [(1, t) for t in a] + [(2, t) for t in b])
    ab = {r["word"]: r["cnt"] for r in common_words(count_by_source(toks)).collect()}
    swapped = toks.withColumn("src", F.when(F.col("src") == 1, 2).otherwise(1))
    ba = {r["word"]: r["cnt"] for r in common_words(count_by_source(swapped)).collect()}
    assert ab == ba == {"alpha": 2, "bravo": 1, "delta": 2}
    wa = toks.where("src = 1").select("word")
    wb = toks.where("src = 2").select("word")
    inter = {r["word"]: r["count"] for r in wa.intersectAll(wb).groupBy("word").count().collect()}
    assert inter == ab


def test_merge_of_shards_equals_count_of_whole(spark):
    texts = [f"w{i % 7} w{i % 3} w{i % 11}" for i in range(200)]
    toks = _tokens(spark, [(i % 5, t) for i, t in enumerate(texts)])
    whole = {r["word"]: r["cnt"] for r in word_count(toks).collect()}
    shards = [word_count(toks.where(F.col("src") == s)) for s in range(5)]
    merged = {r["word"]: r["cnt"] for r in merge_word_counts(shards).collect()}
    assert merged == whole


def test_top_k_is_a_prefix_of_top_k_plus_one_and_levels_keep_ties(spark):
    counts = spark.createDataFrame(
        [("a", 5), ("b", 5), ("c", 4), ("d", 4), ("e", 4), ("f", 1), ("Z", 4)], "word string, cnt bigint"
    )
    for k in range(0, 8):
        small = [tuple(r) for r in top_k_words(counts, k).collect()]
        big = [tuple(r) for r in top_k_words(counts, k + 1).collect()]
        assert big[: len(small)] == small
    assert [tuple(r) for r in top_k_words(counts, 3).collect()] == [(5, "a"), (5, "b"), (4, "Z")]
    levels = {r["word"] for r in top_count_levels(counts, 2).collect()}
    assert levels == {"a", "b", "c", "d", "e", "Z"}


def test_result_does_not_depend_on_partitioning(spark):
    rows = [(1 + i % 2, f"token{i % 13} token{i % 5} token{i % 13}") for i in range(300)]
    df = spark.createDataFrame(rows, "src int, text string")
    stop = spark.createDataFrame([("token3",)], "word string")
    expected = rank_common_words(df, stop, 10).collect()
    for n in (1, 3, 17):
        assert rank_common_words(df.repartition(n), stop, 10).collect() == expected
