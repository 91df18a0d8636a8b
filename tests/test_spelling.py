"""Spelling variants against comparing every two words."""

import random

from wordsift.operators.spelling import spelling_variants


def slips(word, letters):
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + c + word[i + 1 :] for c in letters)
            yield word[:i] + word[i + 1 : i + 2] + word[i] + word[i + 2 :]


def test_variants_equal_comparing_all(spark):
    random.seed(2)
    letters = "abßñ𝒶"  # the last is a lower-case letter above U+FFFF
    words = {"".join(random.choices(letters, k=random.randint(4, 7))) for _ in range(900)}
    counts = {w: random.choice([1, 1, 2, 3, 10, 29, 30, 200]) for w in words}
    counts |= {"Abbba": 500, "abb-b": 500, "abbb1": 500, "abbb": 900}
    wanted = set()
    for w, n in counts.items():
        if len(w) >= 5 and set(w) <= set(letters):
            near = {s for s in slips(w, letters) if s != w and len(s) >= 5 and set(s) <= set(letters) and counts.get(s, 0) >= 10 * n}
            if near:
                best = min(near, key=lambda s: (-counts[s], s.encode()))
                wanted.add((w, n, best, counts[best]))
    table = spark.createDataFrame(list(counts.items()), "word string, cnt bigint")
    assert {tuple(r) for r in spelling_variants(table).collect()} == wanted
    assert len(wanted) > 50
    assert spelling_variants(table.limit(0)).count() == 0
