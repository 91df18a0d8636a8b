"""Ranked search against scoring every document for every item."""

import collections
import math
import random
import re

import pytest

from wordsift.llm import ranked_search

DOCS, ITEMS = "doc_id bigint, text string, score string", "item_id bigint, text string, n string"


def terms(text):
    small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", small)


def all_scores(docs, items, k):
    held = [(i, collections.Counter(terms(t))) for i, t, _ in docs if i is not None]
    held = [(i, c) for i, c in held if c]
    total = sum(sum(c.values()) for _, c in held)
    holding = collections.Counter(t for _, c in held for t in c)
    wanted = collections.defaultdict(set)
    for i, text, _ in items:
        wanted[i] |= set(terms(text))
    rows = []
    for item, query in wanted.items():
        found = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * len(held) // total
            weight = {t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holding[t] + 1))) for t in query & c.keys()}
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items())
            found += [(-score, i)] if score > 0 else []
        rows += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k])]
    return sorted(rows, key=str)


@pytest.mark.parametrize("item_terms", [50_000, 40])
def test_equals_scoring_everything(spark, monkeypatch, item_terms):
    monkeypatch.setattr(ranked_search, "ITEM_TERMS", item_terms)  # few: several passes
    random.seed(4)
    words = [f"w{i}" for i in range(80)] + ["É", "é", "Straße", "漢字", "K9"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(random.choices(words, weights, k=random.randint(0, 60))), "x") for i in range(900)]
    docs += [(1000 + i, "W1, w2;w3--W4 w5", "x") for i in range(150)]  # equal texts tie
    docs += [(2000, None, None), (2001, "", ""), (2002, " .,\n", ""), (None, "w1 w50", ""), (5, "w60 w61 w62", ""), (2003, "w70 " * 50_000, "")]
    items = [(i, " ".join(random.choices(words, k=12)), "y") for i in range(20)]
    items += [(50, None, ""), (51, "", ""), (52, "unheard", ""), (None, "w3 w9", ""), (3, "w77", ""), (3, "w77", ""), (53, "W5 w5 w5 漢字", "")]
    got = ranked_search.ranked_search(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS), 10)
    assert sorted(map(tuple, got.collect()), key=str) == all_scores(docs, items, 10)


def test_branches_hold_every_document_once(monkeypatch):
    monkeypatch.setattr(ranked_search, "LEAF", 4)
    np = ranked_search.np
    random.seed(6)
    vectors = [np.array(sorted(random.sample(range(12), random.randint(1, 6)))) for _ in range(300)] + [np.array([0, 1])] * 30
    ids = np.arange(len(vectors))
    tree = ranked_search.DocumentTree(ids, ids + 10, vectors, [np.ones(len(v), int) for v in vectors], 12)
    leaves = [n for n, (a, b) in zip(tree.nodes, tree.children, strict=True) if a == b]
    assert sorted(i for a, b in leaves for i in range(a, b)) == ids.tolist()
    assert max(b - a for a, b in leaves) <= 4


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert ranked_search.ranked_search(docs, items).count() == 0
    assert ranked_search.ranked_search(docs, spark.createDataFrame([(1, "a", "")], ITEMS)).count() == 0
    assert ranked_search.ranked_search(spark.createDataFrame([(1, "a", "")], DOCS), items).count() == 0
