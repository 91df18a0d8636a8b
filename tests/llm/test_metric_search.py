"""Exact search against all products."""

import random

from wordsift.llm import metric_search


def test_search_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(metric_search, "PAGE", 16)
    monkeypatch.setattr(metric_search, "SUBTREE", 300 * 56)
    monkeypatch.setattr(metric_search, "QUERIES", 7 * 56)
    random.seed(9)
    data = [(i, [random.randint(-40, 40) for _ in range(6)]) for i in range(700)]
    data += [(i, [3, 1, 4, 1, 5, 9]) for i in range(700, 800)]  # many equal vectors: ties by id
    data += [(900, None), (None, [1, 2, 3, 4, 5, 6]), (901, [7]), (902, [])]
    vectors = spark.createDataFrame(data, "vec_id bigint, vector array<bigint>")
    got = metric_search.search(vectors, vectors.where("vec_id % 50 = 0"), 5)
    found = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got.collect())
    known = {i: v for i, v in data if i is not None and v is not None}
    wanted = []
    for q in (i for i in known if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(known[q], v, strict=False)), i) for i, v in known.items() if i != q)
        wanted += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])]
    assert found == sorted(wanted)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id bigint, vector array<bigint>")
    assert metric_search.search(empty, empty).count() == 0
