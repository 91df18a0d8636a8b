"""The path-to-path jobs: bytes written, refusals, argument checks, reading results back."""

import glob
import os

import pytest
from pyspark.errors import AnalysisException

from wordsift.plans.jobs import (
    JobArgumentError,
    main,
    parse_k,
    run_merge_counts,
    run_topk_common_words,
    run_word_count,
    run_word_count_pattern,
    run_word_count_separator,
)
from wordsift.sources.count_tables import InvalidCountLine
from wordsift.sources.stoplists import read_stopword_line_files, read_stopwords_file
from wordsift.sources.text_files import read_numbered_lines


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def output_text(folder):
    parts = sorted(p for p in glob.glob(f"{folder}/part-*") if not os.path.basename(p).startswith("."))
    return "".join(open(p, encoding="utf-8").read() for p in parts)


def test_word_count_golden(spark, scratch):
    write(f"{scratch}/in/file01.txt", "Hello World Bye World\n")
    write(f"{scratch}/in/file02.txt", "Hello Hadoop Goodbye Hadoop")
    # Marker files are skipped like a Hadoop reader does.
    write(f"{scratch}/in/_SUCCESS", "Hello Hello")
    write(f"{scratch}/in/.file01.txt.crc", "Hello")
    run_word_count(spark, f"{scratch}/in", f"{scratch}/out")
    assert output_text(f"{scratch}/out") == "Bye\t1\nGoodbye\t1\nHadoop\t2\nHello\t2\nWorld\t2\n"


def test_word_count_refuses_existing_output(spark, scratch):
    write(f"{scratch}/in/a.txt", "x y")
    os.makedirs(f"{scratch}/out")
    with pytest.raises(AnalysisException):
        run_word_count(spark, f"{scratch}/in", f"{scratch}/out")


def test_separator_job_splits_on_literal_characters(spark, scratch):
    write(f"{scratch}/in/orders.txt", "milk:2,bread:1\n\n  milk.bread, eggs\n      \neggs:12 milk-shake\n")
    counts = run_word_count_separator(spark, f"{scratch}/in", f"{scratch}/out", " \n.,:")
    got = {r["word"]: r["cnt"] for r in counts.collect()}
    assert got == {"milk": 2, "bread": 2, "eggs": 2, "2": 1, "1": 1, "12": 1, "milk-shake": 1}
    lines = output_text(f"{scratch}/out").splitlines()
    assert lines == sorted(lines, key=lambda s: s.encode())


def test_pattern_job_splits_on_matches(spark, scratch):
    write(f"{scratch}/in/log.txt", "up--down-up\n-left---up")
    run_word_count_pattern(spark, f"{scratch}/in", f"{scratch}/out", "-{2,}|^-")
    assert output_text(f"{scratch}/out") == "down-up\t1\nleft\t1\nup\t2\n"


def test_several_inputs_are_counted_together(spark, scratch):
    write(f"{scratch}/a/f.txt", "x y")
    write(f"{scratch}/b/f.txt", "y z")
    run_word_count(spark, [f"{scratch}/a", f"{scratch}/b"], f"{scratch}/out")
    assert output_text(f"{scratch}/out") == "x\t1\ny\t2\nz\t1\n"


def test_pattern_job_takes_several_inputs(spark, scratch):
    write(f"{scratch}/a/f.txt", "x1y")
    write(f"{scratch}/b/f.txt", "y22z")
    run_word_count_pattern(spark, [f"{scratch}/a", f"{scratch}/b"], f"{scratch}/out", "[0-9]")
    assert output_text(f"{scratch}/out") == "x\t1\ny\t2\nz\t1\n"
    with pytest.raises(AnalysisException):
        run_word_count_pattern(spark, f"{scratch}/a", f"{scratch}/out", "[0-9]")


@pytest.mark.parametrize("pattern", ["", "[a-", "(", "*"])
def test_pattern_job_rejects_a_malformed_pattern_before_reading(spark, scratch, pattern):
    with pytest.raises(JobArgumentError):
        run_word_count_pattern(spark, f"{scratch}/does-not-exist", f"{scratch}/out", pattern)


def test_merging_saved_counts_stops_on_a_bad_line(spark, scratch):
    write(f"{scratch}/r1/part-00000", "x\t2\ny\t1\n")
    write(f"{scratch}/r2/part-00000", "y\t4\n")
    run_merge_counts(spark, [f"{scratch}/r1", f"{scratch}/r2"], f"{scratch}/out")
    assert output_text(f"{scratch}/out") == "x\t2\ny\t5\n"
    write(f"{scratch}/r3/part-00000", "y\t4\nz\tmany\nz\n")
    with pytest.raises(InvalidCountLine, match="count line 2 "):
        run_merge_counts(spark, f"{scratch}/r3", f"{scratch}/bad")
    assert not os.path.exists(f"{scratch}/bad")


def test_separator_job_rejects_empty_set_before_reading(spark, scratch):
    with pytest.raises(JobArgumentError):
        run_word_count_separator(spark, f"{scratch}/does-not-exist", f"{scratch}/out", "")


def test_separator_metacharacters_are_literal(spark, scratch):
    write(f"{scratch}/in/f.txt", "a.b|c\\d^e[f]g")
    counts = run_word_count_separator(spark, f"{scratch}/in", f"{scratch}/out", ".|\\^[]")
    assert sorted(r["word"] for r in counts.collect()) == ["a", "b", "c", "d", "e", "f", "g"]


def test_topk_job_writes_one_ordered_file(spark, scratch):
    write(f"{scratch}/a/file01.txt", "Hello World World")
    write(f"{scratch}/b/file02.txt", "Hello there World stuff\nnothing world Hello")
    write(f"{scratch}/stop.txt", "a\nworld\nthere stuff\n")
    run_topk_common_words(spark, f"{scratch}/a", f"{scratch}/b", f"{scratch}/stop.txt", f"{scratch}/out", "10")
    parts = glob.glob(f"{scratch}/out/part-*")
    assert len(parts) == 1
    assert output_text(f"{scratch}/out") == "1\tHello\n1\tWorld\n"
    back = [(r["pos"], r["text"]) for r in read_numbered_lines(spark, f"{scratch}/out").collect()]
    assert sorted(back) == [(1, "1\tHello"), (2, "1\tWorld")]


@pytest.mark.parametrize("k", ["ten", " 5", "5 ", "", "2147483648", "1.5"])
def test_bad_k_is_refused(k):
    with pytest.raises(JobArgumentError):
        parse_k(k)


@pytest.mark.parametrize("k,value", [("0", 0), ("-3", -3), ("+7", 7), ("2147483647", 2147483647)])
def test_good_k(k, value):
    assert parse_k(k) == value


def test_cli_checks_arguments_before_starting(capsys):
    assert main(["topk_common_words", "a", "b", "s", "o", "x"]) == 2
    assert main(["word_count", "only-one"]) == 2
    assert main(["word_count_separator", "in", "out", ""]) == 2
    assert main(["word_count_separator", "in", "out", "more", ","]) == 2
    assert main(["word_count_pattern", "in", "in", "out", ""]) == 2
    assert main(["merge_counts", "only-one"]) == 2
    assert main(["no_such_job"]) == 2


def test_stop_list_files(spark, scratch):
    # Several words per line, a blank line, a duplicate and a CRLF line end.
    write(f"{scratch}/stop.txt", "the of\tand\n\nthe\r\nthing nicht\n")
    words = sorted(r["word"] for r in read_stopwords_file(spark, f"{scratch}/stop.txt").collect())
    assert words == ["and", "nicht", "of", "the", "thing"]
    write(f"{scratch}/s1.txt", "the\nof the\n")
    write(f"{scratch}/s2.txt", "of\nthe\n")
    entries = sorted(r["word"] for r in read_stopword_line_files(spark, [f"{scratch}/s1.txt", f"{scratch}/s2.txt"]).collect())
    assert entries == ["of", "of the", "the"]


def test_numbered_lines_follow_file_and_line_order(spark, scratch):
    for i in range(4):
        write(f"{scratch}/parts/part-{i:05d}", "".join(f"{i}-{j}\n" for j in range(50)))
    rows = read_numbered_lines(spark, f"{scratch}/parts").orderBy("pos").collect()
    assert [r["text"] for r in rows] == [f"{i}-{j}" for i in range(4) for j in range(50)]
    assert [r["pos"] for r in rows] == list(range(1, 201))


def test_grading_result_files(spark, scratch):
    from wordsift.operators.compare import diff_results_exact, grade_result_files, result_lines_from_files

    # Made-up ranked results: the expected file uses a tab and four spaces and ends with a blank line.
    write(f"{scratch}/expected.txt", "17\t    apple\n6\t    course,\n6\t    people\n\n")
    write(f"{scratch}/same.txt", "17\tapple\n6\tcourse,\n6\tpeople\n")
    write(f"{scratch}/swapped.txt", "17\tapple\n6\tpeople\n6\tcourse,\n")
    write(f"{scratch}/short.txt", "17\tapple\n6\tcourse,\n")
    assert grade_result_files(spark, f"{scratch}/expected.txt", f"{scratch}/same.txt") == 1
    assert grade_result_files(spark, f"{scratch}/expected.txt", f"{scratch}/swapped.txt") == -1
    assert grade_result_files(spark, f"{scratch}/expected.txt", f"{scratch}/short.txt") == -4
    rl = result_lines_from_files(spark, f"{scratch}/same.txt", f"{scratch}/same.txt")
    assert diff_results_exact(rl).count() == 0


def test_topk_job_utf16_mode(spark, scratch):
    write(f"{scratch}/a/f.txt", "abc\U0001F600 apple\U0001F600 apple\uff5e")
    write(f"{scratch}/b/f.txt", "abc\U0001F600 apple\U0001F600 apple\uff5e")
    write(f"{scratch}/stop.txt", "")
    run_topk_common_words(spark, f"{scratch}/a", f"{scratch}/b", f"{scratch}/stop.txt", f"{scratch}/o1", 10)
    assert output_text(f"{scratch}/o1") == "1\tapple\uff5e\n1\tapple\U0001F600\n"
    run_topk_common_words(spark, f"{scratch}/a", f"{scratch}/b", f"{scratch}/stop.txt", f"{scratch}/o2", 10, utf16=True)
    assert output_text(f"{scratch}/o2") == "1\tabc\U0001F600\n1\tapple\U0001F600\n1\tapple\uff5e\n"
