"""Aligned result files against trying every matching."""

import itertools
import random

from wordsift.operators.align import diff_results_aligned, matches

LINES = "result_line_id bigint, run_id bigint, side string, line_no bigint, line string"


def best_matching(a, b):
    """Most pairs first, then the earliest expected positions, then the earliest actual ones."""
    for size in range(min(len(a), len(b)), -1, -1):
        for rows in itertools.combinations(range(len(a)), size):
            for columns in itertools.combinations(range(len(b)), size):
                if all(a[i] == b[j] for i, j in zip(rows, columns, strict=True)):
                    return list(zip(rows, columns, strict=True))


def test_matching_equals_trying_everything():
    random.seed(1)
    for _ in range(400):
        a, b = ("".join(random.choices("abc", k=random.randint(0, 7))) for _ in range(2))
        assert matches(a, b) == best_matching(a, b), (a, b)


def test_files_of_many_runs(spark):
    random.seed(5)
    data, wanted, ids = [], [], itertools.count()
    for run in range(150):
        words = "abcdefghijkl" if run % 2 else "ab"
        expected = [f"{random.choice(words)}\t  1" for _ in range(random.randint(0, 6))]
        actual = [line.replace("  ", "") for line in expected if random.random() < 0.8]
        for _ in range(random.randint(0, 2)):
            actual.insert(random.randint(0, len(actual)), f"{random.choice(words)} 1")
        pairs = best_matching([e.split() for e in expected], [a.split() for a in actual])
        for k, (side, lines) in enumerate((("expected", expected), ("actual", actual))):
            wanted += [(run, side, i + 1, line) for i, line in enumerate(lines) if i not in {p[k] for p in pairs}]
            stored = [x for line in lines for x in (line, *([" \t"] if random.random() < 0.2 else []))]  # blank lines do not count
            data += [(next(ids), run, side, n, line) for n, line in enumerate(stored)]
    random.shuffle(data)
    got = diff_results_aligned(spark.createDataFrame(data, LINES))
    assert sorted(map(tuple, got.collect())) == sorted(wanted)


def test_one_inserted_line_is_one_difference(spark):
    lines = [f"{i}\tword{i}" for i in range(500)]
    changed = [*lines[:250], "7\tnew", *lines[250:]]
    data = [(i, 1, "expected", i, t) for i, t in enumerate(lines)] + [(i + 1000, 1, "actual", i, t) for i, t in enumerate(changed)]
    assert [tuple(r) for r in diff_results_aligned(spark.createDataFrame(data, LINES)).collect()] == [(1, "actual", 251, "7\tnew")]
