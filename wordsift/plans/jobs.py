"""End-to-end jobs over text files, as run with ``spark-submit`` or ``python -m wordsift``.

* ``word_count INPUT... OUTPUT`` -- every whitespace-separated token of all
  inputs counted, written as ``word<TAB>count`` lines sorted by word.
* ``word_count_separator INPUT OUTPUT SEPARATORS`` -- the same with tokens
  split on any character of a literal separator set.
* ``word_count_pattern INPUT... OUTPUT PATTERN`` -- the words of all inputs,
  split by a regular expression in Java's syntax.
* ``merge_counts INPUT... OUTPUT`` -- saved ``word<TAB>count`` files summed per
  word; the first line that does not parse stops the job, which then writes nothing.
* ``topk_common_words INPUT_A INPUT_B STOPWORDS OUTPUT K`` -- the k words
  the two inputs share most, scored by the smaller count after dropping
  tokens shorter than five characters and stop words, written as one file of
  ``count<TAB>word`` lines in rank order.

Arguments are validated before any data is read, and an existing output
folder is refused.  Each job is one Spark plan: there is no intermediate
folder between its stages.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsift.functions.text import WHITESPACE, WHITESPACE_VT
from wordsift.operators.counting import common_words, count_by_source, merge_word_counts, word_count
from wordsift.operators.ranking import top_k_words
from wordsift.operators.tokenize import keep_words, tokenize, tokenize_pattern
from wordsift.sources.count_tables import InvalidCountLine, scan_word_counts
from wordsift.sources.stoplists import read_stopwords_file
from wordsift.sources.text_files import (
    read_numbered_lines,
    read_tagged_text_lines,
    read_text_lines,
    sink_ranked_words,
    sink_word_counts,
)

_INT32 = re.compile(r"[+-]?[0-9]+\Z")


class JobArgumentError(ValueError):
    """A job was given arguments it cannot run with."""


def parse_k(value: str) -> int:
    """k as given on the command line: an optional sign and digits, within 32 bits."""
    if not _INT32.match(value or ""):
        raise JobArgumentError(f"k must be an integer, got {value!r}")
    k = int(value)
    if not -(2**31) <= k < 2**31:
        raise JobArgumentError(f"k is out of range: {value!r}")
    return k


def _require_paths(**paths: str) -> None:
    for name, p in paths.items():
        if p is None or not str(p).strip():
            raise JobArgumentError(f"{name} is empty")


def count_words(lines: DataFrame, separators: str = WHITESPACE) -> DataFrame:
    """``word, cnt`` of the lines' ``text``."""
    return word_count(tokenize(lines, separators, keep=[], with_pos=False))


def rank_common_words(tagged: DataFrame, stop: DataFrame, k: int, min_len: int = 5, utf16: bool = False) -> DataFrame:
    """Top-k ``cnt, word`` of tagged lines (``src, text``)."""
    tokens = tokenize(tagged, WHITESPACE_VT, keep=["src"], with_pos=False)
    scores = common_words(count_by_source(keep_words(tokens, stop, min_len, utf16)))
    return top_k_words(scores, k, utf16)


def run_word_count(spark: SparkSession, input_path: str | Sequence[str], output_dir: str) -> DataFrame:
    """Count the tokens of text files and write them sorted by word; returns the counts."""
    paths = [input_path] if isinstance(input_path, str) else list(input_path)
    _require_paths(output=output_dir, **{f"input{i}": p for i, p in enumerate(paths)})
    counts = count_words(read_text_lines(spark, paths))
    sink_word_counts(counts, output_dir, sort=True)
    return counts


def run_word_count_separator(
    spark: SparkSession, input_path: str, output_dir: str, separators: str
) -> DataFrame:
    """Word count with tokens split on any character of ``separators``, taken literally."""
    _require_paths(input=input_path, output=output_dir)
    if not separators:
        raise JobArgumentError("the separator set is empty")
    counts = count_words(read_text_lines(spark, input_path), separators)
    sink_word_counts(counts, output_dir, sort=True)
    return counts


def check_pattern(spark: SparkSession, pattern: str) -> None:
    """Refuse an empty or malformed regular expression; no data is read."""
    if not pattern:
        raise JobArgumentError("the separator pattern is empty")
    try:
        spark.range(1).select(F.split(F.lit("word"), pattern)).collect()
    except PySparkException as e:
        raise JobArgumentError(f"the separator pattern is malformed: {pattern!r}") from e


def count_words_by_pattern(lines: DataFrame, pattern: str) -> DataFrame:
    """``word, cnt`` of the lines' ``text``, cut at every match of a regular expression."""
    check_pattern(lines.sparkSession, pattern)
    return word_count(tokenize_pattern(lines, pattern, keep=[], with_pos=False))


def run_word_count_pattern(spark: SparkSession, input_path: str | Sequence[str], output_dir: str, pattern: str) -> DataFrame:
    """Word count of one or more inputs together, split wherever the regular expression ``pattern`` matches."""
    paths = [input_path] if isinstance(input_path, str) else list(input_path)
    _require_paths(output=output_dir, **{f"input{i}": p for i, p in enumerate(paths)})
    check_pattern(spark, pattern)
    counts = count_words_by_pattern(read_text_lines(spark, paths), pattern)
    sink_word_counts(counts, output_dir, sort=True)
    return counts


def run_merge_counts(spark: SparkSession, input_path: str | Sequence[str], output_dir: str) -> DataFrame:
    """Sum saved ``word<TAB>count`` files per word and write them sorted by word.

    Raises ``InvalidCountLine`` with the number of the first line that does not
    parse, counted over the files in name order; nothing is written then.
    """
    paths = [input_path] if isinstance(input_path, str) else list(input_path)
    _require_paths(output=output_dir, **{f"input{i}": p for i, p in enumerate(paths)})
    lines = read_numbered_lines(spark, paths).select(F.col("pos").alias("count_line_id"), F.lit(0).alias("run_id"), F.col("text").alias("line"))
    counts = merge_word_counts(scan_word_counts(lines, strict=True))
    sink_word_counts(counts, output_dir, sort=True)
    return counts


def run_topk_common_words(
    spark: SparkSession,
    input_a: str,
    input_b: str,
    stopwords_path: str,
    output_dir: str,
    k: int | str,
    utf16: bool = False,
) -> DataFrame:
    """Write the top-k common words of two inputs; returns the ranked rows.

    With ``utf16`` token length is measured and ties are ordered in UTF-16
    code units (a character above U+FFFF counts two) instead of code points
    and UTF-8 bytes.
    """
    _require_paths(input_a=input_a, input_b=input_b, stopwords=stopwords_path, output=output_dir)
    k = parse_k(k) if isinstance(k, str) else int(k)
    stop = read_stopwords_file(spark, stopwords_path)
    ranked = rank_common_words(read_tagged_text_lines(spark, input_a, input_b), stop, k, utf16=utf16)
    sink_ranked_words(ranked, output_dir)
    return ranked


USAGE = """usage:
  python -m wordsift word_count INPUT... OUTPUT
  python -m wordsift word_count_separator INPUT OUTPUT SEPARATORS
  python -m wordsift word_count_pattern INPUT... OUTPUT PATTERN
  python -m wordsift merge_counts INPUT... OUTPUT
  python -m wordsift topk_common_words [--utf16] INPUT_A INPUT_B STOPWORDS OUTPUT K"""


def main(argv: Sequence[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    utf16 = "--utf16" in args[1:2]
    if utf16:
        args = [args[0], *args[2:]]
    arity = {"word_count": 2, "merge_counts": 2, "word_count_separator": 3, "word_count_pattern": 3, "topk_common_words": 5}
    wanted = arity.get(args[0], -1) if args else -1
    several = args[:1] in (["word_count"], ["merge_counts"], ["word_count_pattern"])  # these take any number of inputs
    if wanted < 0 or len(args) - 1 < wanted or (len(args) - 1 > wanted and not several):
        print(USAGE, file=sys.stderr)
        return 2
    job, rest = args[0], args[1:]
    try:
        if job == "topk_common_words":
            parse_k(rest[4])
        elif job == "word_count_separator" and not rest[2]:
            raise JobArgumentError("the separator set is empty")
        elif job == "word_count_pattern" and not rest[-1]:
            raise JobArgumentError("the separator pattern is empty")
    except JobArgumentError as e:
        print(f"error: {e}", file=sys.stderr)
        return 2
    from wordsift.session import build_session

    spark = build_session(app=f"wordsift-{job}")
    try:
        if job == "word_count":
            run_word_count(spark, rest[:-1], rest[-1])
        elif job == "word_count_separator":
            run_word_count_separator(spark, rest[0], rest[1], rest[2])
        elif job == "word_count_pattern":
            run_word_count_pattern(spark, rest[:-2], rest[-2], rest[-1])
        elif job == "merge_counts":
            run_merge_counts(spark, rest[:-1], rest[-1])
        else:
            run_topk_common_words(spark, *rest, utf16=utf16)
    except JobArgumentError as e:
        print(f"error: {e}", file=sys.stderr)
        return 2
    except InvalidCountLine as e:
        print(f"error: {e}", file=sys.stderr)
        return 1
    except AnalysisException as e:
        if "PATH_ALREADY_EXISTS" not in str(e):
            raise
        output = rest[-1] if job in ("word_count", "merge_counts") else rest[-2]
        print(f"error: the output folder already exists: {output}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0
