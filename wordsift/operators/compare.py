"""Comparing expected and actual result files, line by line, at scale.

Result files arrive as rows ``(run_id, side, line_no, result_line_id, line)``
with ``side`` either ``expected`` or ``actual``.  Lines are numbered per file
with the distributed numbering (no single-task window even for a huge file),
the two sides are paired by one grouping on ``(run_id, pos)``, and the
differing pairs are kept.  A run's verdict is an aggregate over those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsift.functions.text import WHITESPACE_VT, is_ascii_blank, split_tokens
from wordsift.operators.numbering import number_rows
from wordsift.session import broadcast_if_small, cut_lineage
from wordsift.sources.corpus import drop_copies
from wordsift.sources.text_files import read_numbered_lines

FILE_KEY = ["run_id", "side"]
LINE_ORDER = ["line_no", "result_line_id"]


def _distinct_lines(result_lines: DataFrame) -> DataFrame:
    cols = result_lines.select("result_line_id", "run_id", "side", "line_no", "line")
    return drop_copies(cols, "result_line_id")


def _pair(numbered: DataFrame, extra: list[str]) -> DataFrame:
    """Per run and position both sides' columns, ``e_`` expected and ``a_`` actual, null where a side has no line."""
    cols = ["line", *extra]

    def of(side: str):
        return F.max(F.when(F.col("side") == side, F.struct(*cols)))

    sides = numbered.where(F.col("side").isin("expected", "actual"))
    pairs = sides.groupBy("run_id", "pos").agg(of("expected").alias("e"), of("actual").alias("a"))
    return pairs.select("run_id", "pos", *[F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in "ea" for c in cols])


def nonblank_numbered(result_lines: DataFrame) -> DataFrame:
    """Non-blank lines of every file, numbered from 1 per file as ``pos``, with their ``fields``."""
    kept = _distinct_lines(result_lines).where(~is_ascii_blank("line"))
    numbered = number_rows(kept, [F.col(c) for c in LINE_ORDER], FILE_KEY)
    return numbered.withColumn("fields", split_tokens("line", WHITESPACE_VT))


def diff_results_fields(result_lines: DataFrame) -> DataFrame:
    """Pairs whose whitespace-separated fields differ, or whose other side is missing.

    Blank lines are dropped and spacing is ignored, so a tab and four spaces
    equal one tab.  Columns: ``run_id, pos, expected, actual``.
    """
    paired = _pair(nonblank_numbered(result_lines), ["fields"])
    return paired.where(~F.col("e_fields").eqNullSafe(F.col("a_fields"))).select(
        "run_id", "pos", F.col("e_line").alias("expected"), F.col("a_line").alias("actual")
    )


def diff_results_exact(result_lines: DataFrame) -> DataFrame:
    """Pairs whose texts differ exactly, ignoring only empty lines at the end of a file."""
    numbered = number_rows(_distinct_lines(result_lines), [F.col(c) for c in LINE_ORDER], FILE_KEY)
    last = cut_lineage(numbered.where("line != ''").groupBy(*FILE_KEY).agg(F.max("pos").alias("_last")))
    paired = _pair(numbered.join(broadcast_if_small(last), FILE_KEY).where("pos <= _last"), [])
    differs = (
        F.col("e_line").isNull()
        | F.col("a_line").isNull()
        | (F.col("e_line") != F.col("a_line"))
    )
    return paired.where(differs).select(
        "run_id", "pos", F.col("e_line").alias("expected"), F.col("a_line").alias("actual")
    )


def grade_result_runs(result_lines: DataFrame) -> DataFrame:
    """Per run: kept line counts and a verdict, -4 (line counts differ), -1 (a pair differs) or 1."""
    # Runs with nothing but blank lines get a verdict too; listing them reads one column.
    runs = result_lines.select("run_id").distinct()
    found = _pair(nonblank_numbered(result_lines), ["fields"]).groupBy("run_id").agg(
        F.count("e_line").alias("n_expected"),
        F.count("a_line").alias("n_actual"),
        F.count_if(~F.col("e_fields").eqNullSafe(F.col("a_fields"))).alias("_n_bad"),
    )
    out = runs.join(found, "run_id", "left")
    n_e = F.coalesce("n_expected", F.lit(0)).cast("bigint")
    n_a = F.coalesce("n_actual", F.lit(0)).cast("bigint")
    verdict = (
        F.when(n_e != n_a, F.lit(-4))
        .when(F.coalesce("_n_bad", F.lit(0)) > 0, F.lit(-1))
        .otherwise(F.lit(1))
        .cast("int")
    )
    return out.select("run_id", n_e.alias("n_expected"), n_a.alias("n_actual"), verdict.alias("verdict"))


def result_lines_from_files(spark: SparkSession, expected_path: str, actual_path: str, run_id: int = 0) -> DataFrame:
    """Two result files as rows of the ``result_lines`` layout, numbered in file order.

    Both files (or folders of part files, read in name order) are numbered
    with the distributed line numbering; ids are made unique across the two.
    """
    def side(path: str, name: str, offset: int) -> DataFrame:
        lines = read_numbered_lines(spark, path)
        return lines.select(
            (F.col("pos") + F.lit(offset)).alias("result_line_id"),
            F.lit(run_id).cast("bigint").alias("run_id"),
            F.lit(name).alias("side"),
            F.col("pos").alias("line_no"),
            F.col("text").alias("line"),
        )

    return side(expected_path, "expected", 0).unionByName(side(actual_path, "actual", 1 << 40))


def grade_result_files(spark: SparkSession, expected_path: str, actual_path: str) -> int:
    """Verdict of an actual result file against the expected one: 1 pass, -1 a line differs, -4 line counts differ."""
    rows = grade_result_runs(result_lines_from_files(spark, expected_path, actual_path)).collect()
    return rows[0]["verdict"] if rows else 1
