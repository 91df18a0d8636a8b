"""Runs whose saved counts feed the table of latest counts."""

from wordsift.plans.runs_history import successful_word_count_runs


def test_runs_without_arguments_are_left_out(spark):
    rows = [(1, "word_count", ["/in", "/out"], None, "succeeded"), (2, "word_count", [], None, "SUCCEEDED")]
    runs = spark.createDataFrame(rows, "run_id bigint, job string, argv array<string>, submitted_at timestamp_ntz, status string")
    assert [(r.run_id, r.input_path) for r in successful_word_count_runs(runs).collect()] == [(1, "/in")]
