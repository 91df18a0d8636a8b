"""Parsing saved word<TAB>count lines, quarantining bad ones, merging and totals."""

import os

import pytest

from wordsift.sources.count_tables import (
    InvalidCountLine,
    count_table_totals,
    load_count_tables,
    quarantine_count_lines,
    save_count_table,
    scan_word_counts,
    split_count_lines,
)

# Made-up saved count lines, including every kind of damage a run may leave.
LINES = [
    (1, 10, "apple\t3"),
    (2, 10, "pear\t+4"),
    (3, 10, "plum\t-2"),
    (4, 10, "  fig\t1"),
    (5, 10, "kiwi"),
    (6, 10, "kiwi\t"),
    (7, 10, "lime\t12x"),
    (8, 10, "big\t9223372036854775807"),
    (9, 10, "huge\t9223372036854775808"),
    (10, 10, ""),
    (11, 10, "\t \x0b"),
    (12, 10, None),
    (13, 10, "date \t 7 extra fields"),
    (14, 10, "crlf\t5\r"),
    (15, 11, "apple\t1"),
    (15, 11, "apple\t1"),
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(
        [(i, r, "part-r-00000", t) for i, r, t in LINES], "count_line_id bigint, run_id bigint, part_file string, line string"
    )


def test_parse(lines):
    got = {r["count_line_id"]: (r["word"], r["cnt"], r["valid"]) for r in scan_word_counts(lines).collect()}
    assert got == {
        1: ("apple", 3, True),
        2: ("pear", 4, True),
        3: ("plum", -2, True),
        4: (None, None, False),
        5: (None, None, False),
        6: (None, None, False),
        7: (None, None, False),
        8: ("big", 9223372036854775807, True),
        9: (None, None, False),
        10: (None, None, False),
        11: (None, None, False),
        12: (None, None, False),
        13: ("date", 7, True),
        14: (None, None, False),
        15: ("apple", 1, True),
    }


def test_strict_mode_names_the_first_bad_line(lines):
    with pytest.raises(InvalidCountLine, match="count line 4 "):
        scan_word_counts(lines, strict=True)


def test_quarantine_reasons(lines):
    got = {r["count_line_id"]: r["reason"] for r in quarantine_count_lines(lines).collect()}
    assert got == {
        4: "missing_count", 5: "missing_count", 6: "missing_count", 7: "bad_count", 9: "bad_count",
        10: "blank", 11: "blank", 12: "blank", 14: "bad_count",
    }


def test_split_writes_both_tables(spark, lines, scratch):
    bad, good = split_count_lines(spark, lines, f"{scratch}/q", f"{scratch}/v")
    assert bad.count() == 9
    assert sorted((r["run_id"], r["word"], r["cnt"]) for r in good.collect())[:2] == [(10, "apple", 3), (10, "big", 9223372036854775807)]
    assert good.count() == 6


def test_totals(lines):
    got = {r["run_id"]: tuple(r)[1:] for r in count_table_totals(lines).collect()}
    assert got[11] == (1, 0, 1, 1)
    # 3 + 4 - 2 + 7 + max: the sum does not fit in 64 bits and is reported as NULL.
    assert got[10] == (14, 9, 5, None)


def test_latest_counts_table_is_idempotent(spark, scratch):
    import datetime as dt

    from wordsift.plans.runs_history import LatestCountsTable

    t0 = dt.datetime(2026, 1, 1)
    schema = "input_path string, word string, cnt bigint, run_id bigint, submitted_at timestamp_ntz"
    old = spark.createDataFrame([("/in", "a", 1, 1, t0), ("/in", "b", 5, 1, t0)], schema)
    new = spark.createDataFrame([("/in", "a", 3, 2, t0 + dt.timedelta(days=1))], schema)
    table = LatestCountsTable(spark, f"{scratch}/latest")
    table.merge(old)
    table.merge(new)
    first = sorted(tuple(r) for r in table.read().select("input_path", "word", "cnt", "run_id").collect())
    assert first == [("/in", "a", 3, 2), ("/in", "b", 5, 1)]
    # Re-applying an already merged (older) run changes nothing.
    table.merge(old)
    again = sorted(tuple(r) for r in table.read().select("input_path", "word", "cnt", "run_id").collect())
    assert again == first and table.version() == 3


def test_tables_are_loaded_whole_or_not_at_all(spark, lines, scratch):
    more = [(20, 12, "", "x\t9223372036854775807"), (21, 12, "", "y\t1"), (22, 12, "", "x\t-1"), (31, 13, "", "late"), (30, 13, "", "bad\t")]
    table = lines.unionByName(spark.createDataFrame(more, lines.schema))
    assert sorted(map(tuple, load_count_tables(table).collect()), key=str) == [
        (10, None, None, 4), (11, "apple", 1, None), (12, "x", 2**63 - 2, None), (12, "y", 1, None), (13, None, None, 30),
    ]
    assert sorted(map(tuple, save_count_table(table, 12, f"{scratch}/12").collect())) == [("x", 2**63 - 2), ("y", 1)]
    with pytest.raises(InvalidCountLine, match="count line 30 "):
        save_count_table(table, 13, f"{scratch}/13")
    assert not os.path.exists(f"{scratch}/13")
