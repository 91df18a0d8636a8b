"""Repeated passages against listing every stretch of every text."""

import collections
import random

import pytest

from wordsift.operators.passages import repeated_passages


def plain(posts, shortest):
    places = collections.defaultdict(list)
    for post, text in posts:
        words = (text or "").split()
        for a in range(len(words)):
            for b in range(a + shortest, len(words) + 1):
                before, after = words[a - 1] if a else None, words[b] if b < len(words) else None
                places[" ".join(words[a:b])].append((post, before, after))
    found = []
    for passage, held in places.items():
        sides = [{h[k] for h in held} for k in (1, 2)]
        if len(held) > 1 and all(len(s) > 1 or None in s for s in sides):
            found.append((passage, passage.count(" ") + 1, len(held), len({h[0] for h in held})))
    return sorted(found)


@pytest.mark.parametrize("words", ["ab", "abcdefgh"])
def test_passages_equal_listing_everything(spark, words):
    random.seed(len(words))
    texts = [random.choices(words, k=random.randint(0, 14)) for _ in range(40)]
    for _ in range(15):  # quotations, some of them of whole texts
        quoted = random.choice(texts)
        at = random.randint(0, max(0, len(quoted) - 4))
        texts.append([*random.choices(words, k=2), *quoted[at:], *random.choices(words, k=random.randint(0, 2))])
    posts = [(i, random.choice(["  ", "\n", " \t"]).join(t)) for i, t in enumerate(texts)]
    posts += [(900, None), (901, ""), (902, "z " * 30), (903, posts[3][1]), (904, posts[3][1])]
    got = repeated_passages(spark.createDataFrame(posts, "post_id bigint, text string"), 3)
    assert sorted(map(tuple, got.collect())) == plain(posts, 3)


def test_a_long_copy_is_one_passage(spark):
    text = " ".join(f"w{i}" for i in range(20_000))
    posts = spark.createDataFrame([(1, text), (2, "before " + text), (3, text + " after")], "post_id bigint, text string")
    assert [tuple(r) for r in repeated_passages(posts).collect()] == [(text, 20_000, 3, 3)]
    assert repeated_passages(posts.limit(0)).count() == 0
