"""Named queries over a small made-up folder of tables, with every row worked out by hand."""

import datetime as dt

import pytest

from wordsift.plans import queries as Q
from wordsift.sources.tables import TABLE_SCHEMAS

T = dt.datetime(2026, 3, 1, 10)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    lines = {1: "apple apple grape melon", 2: "apple grape grape stopp the", 3: "melon melon grape", 4: "hidden hidden"}
    rows = {
        "text_lines": [(i, i, 1, t, T, T) for i, t in lines.items()] + [(1, 1, 1, lines[1], T, T)],  # one line delivered twice
        "corpus_files": [(1, "a", "/a/1", None, None, T), (2, "b", "/b/2", None, None, T), (3, "c", "/c/3", None, None, T), (4, "c", "/c/_4", None, None, T)],
        "stop_lines": [(1, "default", 1, "stopp the")],
        "job_runs": [
            (1, "word_count", ["in", "o1"], T, T, "SUCCEEDED", None),
            (2, "word_count", ["in", "o2"], T + dt.timedelta(hours=1), T, "FAILED", None),
            (3, "word_count", ["in", "o3"], T + dt.timedelta(hours=2), T, "succeeded", None),
            (4, "word_count", ["other", "o4"], T, T, "SUCCEEDED", None),
        ],
        "count_lines": [
            (i, run, "part-r-00000", line, T)
            for i, (run, line) in enumerate([(1, "fig\t1"), (1, "pear\t2"), (1, "plum\t3"), (2, "fig\t9"), (3, "fig\t1"), (3, "pear\t5"), (3, "kiwi\t1"), (4, "fig\t7")])
        ],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, TABLE_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_common_words_of_every_pair(spark, folder):
    assert rows(Q.common_words_all_pairs(spark, folder)) == [
        ("a", "b", 1, "apple", 1), ("a", "b", 2, "grape", 1), ("a", "c", 1, "grape", 1), ("a", "c", 2, "melon", 1), ("b", "c", 1, "grape", 1),
    ]


def test_most_frequent_words_of_each_corpus(spark, folder):
    assert rows(Q.top_k_words_per_corpus(spark, folder)) == [
        ("a", 1, "apple", 2), ("a", 2, "grape", 1), ("a", 3, "melon", 1), ("b", 1, "grape", 2), ("b", 2, "apple", 1), ("c", 1, "melon", 2), ("c", 2, "grape", 1),
    ]


def test_share_of_stop_words(spark, folder):
    assert rows(Q.stop_list_coverage(spark, folder)) == [("a", 4, 0, 0.0), ("b", 5, 2, 0.4), ("c", 3, 0, 0.0)]


def test_shared_vocabulary(spark, folder):
    assert rows(Q.corpus_vocabulary_overlap(spark, folder)) == [("a", "b", 3, 2, 2, 2 / 3), ("a", "c", 3, 2, 2, 2 / 3), ("b", "c", 2, 2, 1, 1 / 3)]


def test_changes_between_two_runs(spark, folder):
    got = Q.diff_count_tables(spark, folder).orderBy("word").collect()  # run 2 failed, and one input has a single run
    assert [tuple(r) for r in got] == [("in", "kiwi", 1, None), ("in", "pear", 5, 2), ("in", "plum", None, 3)]
