"""Collocations and keywords against plain counting, and scores worked out by hand."""

import collections
import math
import random

import pytest

from wordsift.operators import associations


def likelihood_ratio(cells):
    total = sum(map(sum, cells))
    rows, columns = [sum(r) for r in cells], [sum(c) for c in zip(*cells, strict=True)]
    return 2 * sum(o * math.log(o * total / (rows[i] * columns[j])) for i, r in enumerate(cells) for j, o in enumerate(r) if o)


def test_collocations_equal_plain_counting(spark):
    random.seed(1)
    lines = [" ".join(random.choices(["new", "york", "the", "a", "of", "é", "The"], [3, 3, 9, 6, 6, 1, 2], k=random.randint(0, 9))) for _ in range(300)]
    lines = [line.replace("new", "new york") for line in lines] + [None, "", "  \t", " one ", "tic\x0btac  tic"]
    pairs = collections.Counter(p for line in lines for w in [(line or "").split()] for p in zip(w, w[1:], strict=False))
    total, starts, ends = sum(pairs.values()), collections.Counter(), collections.Counter()
    for (x, y), n in pairs.items():
        starts[x] += n
        ends[y] += n
    wanted = []
    for (x, y), n in pairs.items():
        if n * total > starts[x] * ends[y]:
            score = likelihood_ratio([[n, starts[x] - n], [ends[y] - n, total - starts[x] - ends[y] + n]])
            wanted.append((-round(score, 4), x.encode(), y.encode(), n))
    found = associations.collocations(associations.neighbour_pairs(spark.createDataFrame([(t,) for t in lines], "text string")), 12)
    got = [(-r.score, r.first_word.encode(), r.second_word.encode(), r.cnt) for r in found.orderBy("rank").collect()]
    assert [g[1:] for g in got] == [w[1:] for w in sorted(wanted)[:12]]
    assert [g[0] for g in got] == pytest.approx([w[0] for w in sorted(wanted)[:12]], abs=1e-4)
    assert got[0][1:3] == (b"new", b"york")


def test_a_pair_by_hand(spark):
    # "a b" three times and "c d" once: the cells are 3, 0, 0 and 1.
    lines = spark.createDataFrame([("a b",), ("a b",), ("a b",), ("c d",)], "text string")
    row = associations.collocations(associations.neighbour_pairs(lines)).first()
    assert (row["rank"], row.first_word, row.second_word, row.cnt) == (1, "a", "b", 3)
    assert row.score == round(2 * (3 * math.log(4 / 3) + math.log(4)), 4)


def test_keywords_by_hand(spark):
    counts = [("a", "pear", 6), ("a", "plum", 2), ("b", "plum", 6), ("b", "pear", 1), ("b", "fig", 1), ("c", "fig", 4)]
    table = spark.createDataFrame(counts, "corpus string, word string, cnt bigint")
    got = [tuple(r) for r in associations.corpus_keywords(table, 1).orderBy("corpus").collect()]
    sizes = {"a": 8, "b": 8, "c": 4}
    wanted = []
    for corpus, word in (("a", "pear"), ("b", "plum"), ("c", "fig")):
        here = dict((c, n) for c, w, n in counts if w == word).get(corpus)
        total = sum(n for _, w, n in counts if w == word)
        p, rest = total / 20, 20 - sizes[corpus]
        score = 2 * (here * math.log(here / (sizes[corpus] * p)) + (total - here and (total - here) * math.log((total - here) / (rest * p))))
        wanted.append((corpus, 1, word, here, round(score, 4)))
    assert got == wanted


def test_nothing_to_compare(spark):
    empty = spark.createDataFrame([], "text string")
    assert associations.collocations(associations.neighbour_pairs(empty)).count() == 0
    one = spark.createDataFrame([("a", "pear", 6)], "corpus string, word string, cnt bigint")
    assert associations.corpus_keywords(one).count() == 0  # no other corpus: no word stands out
