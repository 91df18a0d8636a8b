"""The approximate queries stay within their stated error against exact brute-force answers on the tables."""

import pytest
from pyspark.sql import functions as F

from wordsift.functions.text import WHITESPACE_VT
from wordsift.plans import pipelines as P
from wordsift.plans import queries as Q
from wordsift.sources.tables import Tables


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, tables_dir):
    return f"{tables_dir}/{request.param}"


def test_distinct_words_error(spark, folder):
    exact = {
        r["corpus"]: r["n"]
        for r in P.corpus_tokens(Tables(spark, folder)).groupBy("corpus").agg(F.countDistinct("word").alias("n")).collect()
    }
    for r in Q.approx_distinct_words(spark, folder).collect():
        truth = exact.get(r["corpus"], 0)
        if truth < 1000:
            assert r["n_words_est"] == truth
        else:
            assert abs(r["n_words_est"] - truth) <= 0.05 * truth


def test_heavy_hitters_error(spark, folder):
    tokens = P.all_tokens(Tables(spark, folder), WHITESPACE_VT, [])
    truth = {r["word"]: r["count"] for r in tokens.groupBy("word").count().collect()}
    n = sum(truth.values())
    got = {r["word"]: r["cnt_est"] for r in Q.approx_top_words(spark, folder).collect()}
    for w, c in truth.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0005 * n:
            assert w not in got
    assert all(abs(est - truth[w]) <= 0.0005 * n for w, est in got.items())


def test_percentile_ranks(spark, folder):
    counts = Q.count_by_corpus(spark, folder).collect()
    got = {r["corpus"]: r for r in Q.approx_count_percentiles(spark, folder).collect()}
    for corpus, row in got.items():
        values = sorted(r["cnt"] for r in counts if r["corpus"] == corpus)
        n = len(values)
        if n == 0:
            assert row["p50"] is None and row["p90"] is None and row["p99"] is None
            continue
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[name]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
