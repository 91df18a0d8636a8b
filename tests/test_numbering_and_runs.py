"""Distributed row numbering, run audits and result-file comparison against brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from wordsift.operators.compare import diff_results_exact, diff_results_fields, grade_result_runs
from wordsift.operators.numbering import number_rows


def test_number_rows_matches_sorted_positions(spark):
    rnd = random.Random(7)
    # One hot group holding most rows, several small ones.
    rows = [(0 if rnd.random() < 0.7 else rnd.randint(1, 9), rnd.randint(0, 10**6), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, k int, id int").repartition(7)
    got = {r["id"]: r["pos"] for r in number_rows(df, [F.col("k"), F.col("id")], ["g"]).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        expected.update({r[2]: i + 1 for i, r in enumerate(members)})
    assert got == expected
    total = {r["id"]: r["pos"] for r in number_rows(df, [F.col("k"), F.col("id")]).collect()}
    assert sorted(total.values()) == list(range(1, 3001))


def _runs(spark, rows):
    return spark.createDataFrame(
        rows,
        "run_id bigint, job string, argv array<string>, submitted_at timestamp_ntz, finished_at timestamp_ntz, "
        "status string, restart_of bigint",
    )


T0 = dt.datetime(2026, 1, 1)


def _t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _result_lines(spark, files):
    rows, rid = [], 0
    for (run, side), lines in files.items():
        for n, line in enumerate(lines, start=1):
            rid += 1
            rows.append((rid, run, side, n, line))
    return spark.createDataFrame(rows, "result_line_id bigint, run_id bigint, side string, line_no bigint, line string")


def test_result_comparisons(spark):
    # Made-up expected and actual result files of four runs.
    files = {
        (1, "expected"): ["17\t    apple", "6\t    course,", ""],
        (1, "actual"): ["17\tapple", "6\tcourse,"],
        (2, "expected"): ["3\ta", "2\tb"],
        (2, "actual"): ["3\ta", "", "2\tc"],
        (3, "expected"): ["1\tx", "1\ty"],
        (3, "actual"): ["1\tx"],
        (4, "actual"): ["  ", None],
    }
    rl = _result_lines(spark, files)
    fields = {(r["run_id"], r["pos"]): (r["expected"], r["actual"]) for r in diff_results_fields(rl).collect()}
    assert fields == {(2, 2): ("2\tb", "2\tc"), (3, 2): ("1\ty", None)}
    exact = {(r["run_id"], r["pos"]) for r in diff_results_exact(rl).collect()}
    assert exact == {(1, 1), (1, 2), (2, 2), (2, 3), (3, 2), (4, 1)}
    grades = {r["run_id"]: (r["n_expected"], r["n_actual"], r["verdict"]) for r in grade_result_runs(rl).collect()}
    assert grades == {1: (2, 2, 1), 2: (2, 2, -1), 3: (2, 1, -4), 4: (0, 0, 1)}
