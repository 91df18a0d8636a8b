"""Corpus statistics against rows worked out by hand on a few made-up lines."""

import datetime as dt
import math

import pytest

from wordsift.functions.text import WHITESPACE_VT
from wordsift.operators import counting, profiles
from wordsift.operators.tokenize import tokenize
from wordsift.sources.corpus import corpus_lines

MARCH, APRIL = dt.datetime(2026, 3, 31, 23), dt.datetime(2026, 4, 1)


@pytest.fixture(scope="module")
def tables(spark):
    """Two corpora, a hidden file, a file without a corpus and a line delivered twice."""
    files = [(1, "a", "/a/1.txt"), (2, "a", "/a/2.txt"), (3, "b", "/b/3.txt"), (4, "b", "/b/_tmp"), (5, None, "/5.txt")]
    lines = [
        (1, 1, "pear fig pear", MARCH, MARCH + dt.timedelta(hours=3)),
        (1, 1, "pear fig pear", MARCH, MARCH + dt.timedelta(hours=3)),
        (2, 2, "fig plum", APRIL, APRIL),
        (3, 3, "fig Fig", APRIL, APRIL + dt.timedelta(seconds=5)),
        (4, 4, "hidden", APRIL, APRIL),
        (5, 5, "stray", None, APRIL),
        (6, 9, "lost", None, APRIL),
    ]
    schema = "line_id bigint, file_id bigint, text string, written_at timestamp_ntz, arrived_at timestamp_ntz"
    return spark.createDataFrame(lines, schema), spark.createDataFrame(files, "file_id bigint, corpus string, path string")


def tokens(tables, copies=False):
    lines = corpus_lines(*tables, None, ["file_id", "text", "written_at"], copies)
    return tokenize(lines, WHITESPACE_VT, keep=["corpus", "file_id", "written_at"], with_pos=False)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("copies", [False, True])
def test_spread_of_words(tables, copies):
    found = tokens(tables, copies)
    assert rows(profiles.document_frequency(found)) == [
        ("a", "fig", 2), ("a", "pear", 1), ("a", "plum", 1), ("b", "Fig", 1), ("b", "fig", 1),
    ]
    assert rows(profiles.suggest_stopwords(found, 2)) == [(1, "fig", 3), (2, "Fig", 1)]
    months = dt.date(2026, 3, 1), dt.date(2026, 4, 1)
    assert rows(profiles.vocabulary_growth(found)) == [("a", months[0], 2, 2), ("a", months[1], 2, 1), ("b", months[1], 2, 2)]


def test_counts_by_month_and_length(tables):
    march, april = dt.date(2026, 3, 1), dt.date(2026, 4, 1)
    assert rows(profiles.word_count_by_month(tokens(tables))) == [
        ("a", march, "fig", 1), ("a", march, "pear", 2), ("a", april, "fig", 1), ("a", april, "plum", 1),
        ("b", april, "Fig", 1), ("b", april, "fig", 1),
    ]
    assert rows(profiles.word_length_histogram(tokens(tables))) == [(3, 4, 2), (4, 3, 2)]


def test_words_that_occur_once(tables):
    names = tables[1].where("corpus is not null").select("corpus").distinct()
    assert rows(profiles.hapax_per_corpus(tokens(tables), names)) == [("a", 3, 1, 1 / 3), ("b", 2, 2, 1.0)]


def test_a_word_found_in_every_file_scores_nothing(tables):
    got = rows(profiles.tfidf_top_terms(tokens(tables), 2))
    expected = [(1, 1, "pear", 2 * math.log(3)), (1, 2, "fig", 0.0), (2, 1, "plum", math.log(3)), (2, 2, "fig", 0.0),
                (3, 1, "Fig", math.log(3)), (3, 2, "fig", 0.0)]
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in expected])


def test_lines_without_a_corpus_and_late_lines(tables):
    lines = tables[0].distinct()
    assert rows(profiles.orphan_lines_audit(lines, tables[1])) == [("hidden_file", 1, 1), ("no_corpus", 1, 1), ("unknown_file", 1, 1)]
    march, april = dt.date(2026, 3, 31), dt.date(2026, 4, 1)
    assert rows(profiles.late_line_report(lines)) == [(1, march, 1, 1, 10800), (2, april, 1, 0, 0), (3, april, 1, 0, 5), (4, april, 1, 0, 0)]


def test_common_words_of_either_side(spark):
    counts = spark.createDataFrame([("fig", 3, 1), ("pear", 2, 0), ("plum", 1, 4)], "word string, cnt_a bigint, cnt_b bigint")
    assert rows(counting.common_words_outer(counts)) == [("fig", 1), ("pear", 0), ("plum", 1)]
    assert rows(counting.words_by_count(counting.common_words(counts))) == [(1, ["fig", "plum"])]
