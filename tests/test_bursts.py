"""Bursts of made-up hourly counts against trying all sets of spans."""

import datetime as dt
import math
import random

import pytest

from wordsift.operators.bursts import bursting_words, hourly_counts

START = dt.datetime(2026, 2, 27, 22)


def best_spans(word, total):
    """The best closed choice up to each hour: (gain, fewer hours, spans)."""
    n, p = len(total), sum(word) / sum(total)
    if p >= 0.5:
        return []
    gains = [r * math.log(2) + (d - r) * math.log((1 - 2 * p) / (1 - p)) for r, d in zip(word, total, strict=True)]
    best = [(0.0, 0, ())]
    for end in range(n):
        choices = [best[-1]]
        for start in range(end + 1):
            gain, fewer, spans = best[start]
            weight = sum(gains[start : end + 1])
            choices.append((gain + weight - math.log(n), fewer - (end + 1 - start), (*spans, (start, end, sum(word[start : end + 1]), weight))))
        best.append(max(choices, key=lambda c: (round(c[0], 9), c[1])))
    return best[-1][2]


def test_bursts_equal_trying_everything(spark):
    random.seed(7)
    hours = 60
    rates = {f"w{i}": [random.choice([0, 0, 1, 2]) for _ in range(hours)] for i in range(12)}
    for i, word in enumerate(rates):
        for hour in range(5 * i, 5 * i + 4 if i < 8 else 5 * i):
            rates[word][hour % hours] += random.randint(2, 15)
    rates["most"] = [random.randint(100, 140) for _ in range(hours)]  # over half of all tokens
    for word in rates:
        rates[word][30:33] = [0] * 3  # a quiet time, in which nothing was written
    rates["w0"][0] = rates["w1"][-1] = 9
    rows = [(w, START + dt.timedelta(hours=h), n) for w, counts in rates.items() for h, n in enumerate(counts) if n]
    total = [sum(c[h] for c in rates.values()) for h in range(hours)]
    wanted = []
    for word, counts in rates.items():
        for a, b, n, weight in best_spans(counts, total):
            wanted.append((word, START + dt.timedelta(hours=a), START + dt.timedelta(hours=b), n, pytest.approx(weight)))
    got = bursting_words(spark.createDataFrame(rows, "word string, hour timestamp_ntz, cnt bigint"))
    assert sorted(map(tuple, got.collect())) == sorted(wanted, key=lambda r: r[:2])
    assert len(wanted) > 5


def test_hours_of_tokens(spark):
    rows = [("a", START + dt.timedelta(minutes=59)), ("a", START), ("a", None), ("b", START + dt.timedelta(minutes=60))]
    got = hourly_counts(spark.createDataFrame(rows, "word string, written_at timestamp_ntz")).collect()
    assert sorted(map(tuple, got)) == [("a", START, 2), ("b", START + dt.timedelta(hours=1), 1)]
    assert bursting_words(hourly_counts(spark.createDataFrame([], "word string, written_at timestamp_ntz"))).count() == 0
