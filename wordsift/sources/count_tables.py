"""Saved word-count outputs: parsing, validation and quarantine.

An earlier run writes ``word<TAB>count`` lines.  Reading them back, a line is
split on runs of space, tab, form feed and vertical tab; it is valid when it
has a non-empty word and a count that is an optional sign and decimal digits
within the signed 64-bit range.  Invalid lines are either flagged, set aside
with a reason, or (in strict mode) stop the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsift.functions.text import (
    COUNT_FIELD_SEPARATORS,
    drop_trailing_empty,
    is_signed_decimal,
    split_count_line,
)
from wordsift.session import broadcast_if_small, cut_lineage
from wordsift.sources.corpus import drop_copies


class InvalidCountLine(ValueError):
    """Raised in strict mode for the first count line that does not parse."""


def dedupe_count_lines(count_lines: DataFrame) -> DataFrame:
    """One row per ``count_line_id``; repeated ids are exact copies."""
    return drop_copies(count_lines, "count_line_id")


def with_count_fields(count_lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``_fields`` (split, trailing empty fields dropped) and ``_value`` (the count, if it parses).

    Each step is its own projection over column references, so the split
    runs once per line and the generated code stays small.
    """
    d = count_lines.withColumn("_parts", split_count_line(line_col))
    d = d.withColumn("_fields", drop_trailing_empty("_parts")).drop("_parts")
    d = d.withColumn("_second", F.when(F.size("_fields") >= 2, F.element_at("_fields", 2)))
    d = d.withColumn("_value", F.when(is_signed_decimal("_second"), F.col("_second").try_cast("bigint")))
    return d.drop("_second")


# A valid count line: a non-empty first field, a run of separators, then a
# second field that is an optional sign and decimal digits, ending at a
# separator or at the end of the line.  This is the same rule as splitting
# into fields (see ``with_count_fields``), written as one anchored pattern.
VALID_COUNT_LINE = r"(?s)^([^ \t\f\x0B]+)[ \t\f\x0B]+([+-]?[0-9]+)(?:[ \t\f\x0B].*)?\z"


def parse_count_lines(count_lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``word``, ``cnt`` and ``valid`` to each count line (word and cnt NULL unless valid).

    The count must also fit in a signed 64-bit integer.
    """
    line = F.col(line_col)
    matched = F.coalesce(line.rlike(VALID_COUNT_LINE), F.lit(False))
    value = F.when(matched, F.regexp_extract(line, VALID_COUNT_LINE, 2).try_cast("bigint"))
    d = count_lines.withColumn("cnt", value)
    d = d.withColumn("valid", matched & F.col("cnt").isNotNull())
    d = d.withColumn("word", F.when(F.col("valid"), F.regexp_extract(line, VALID_COUNT_LINE, 1)))
    return d.withColumn("cnt", F.when(F.col("valid"), F.col("cnt")))


def scan_word_counts(count_lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed word counts of saved count lines: ``count_line_id, run_id, word, cnt, valid``.

    With ``strict=True`` the call fails on the first invalid line (lowest id),
    naming its ``count_line_id``; the check is one distributed aggregate.
    """
    parsed = parse_count_lines(dedupe_count_lines(count_lines)).select(
        "count_line_id", "run_id", "word", "cnt", "valid"
    )
    if strict:
        first_bad = parsed.where(~F.col("valid")).agg(F.min("count_line_id").alias("id")).first()
        if first_bad is not None and first_bad["id"] is not None:
            raise InvalidCountLine(f"count line {first_bad['id']} does not parse as word<TAB>count")
    return parsed


def _word_totals(parsed: DataFrame) -> DataFrame:
    """``run_id, word, cnt`` summed per word; a total beyond 64 bits is NULL."""
    total = F.sum(F.col("cnt").cast("decimal(38,0)")).try_cast("bigint")
    return parsed.groupBy("run_id", "word").agg(total.alias("cnt"))


def load_count_tables(count_lines: DataFrame) -> DataFrame:
    """Every saved table, whole or not at all: ``run_id, word, cnt, failed_line_id``.

    A table with an invalid line gives a single row that names the first one (its
    lowest id) and none of its counts; the other tables are not affected.
    """
    parsed = cut_lineage(parse_count_lines(dedupe_count_lines(count_lines)).select("count_line_id", "run_id", "word", "cnt", "valid"))
    failed = cut_lineage(parsed.where("not valid").groupBy("run_id").agg(F.min("count_line_id").alias("failed_line_id")))
    whole = _word_totals(parsed.join(broadcast_if_small(failed), "run_id", "left_anti"))
    none = [F.lit(None).cast("string").alias("word"), F.lit(None).cast("bigint").alias("cnt")]
    return whole.withColumn("failed_line_id", F.lit(None).cast("bigint")).unionByName(failed.select("run_id", *none, "failed_line_id"))


def save_count_table(count_lines: DataFrame, run_id: int, out_dir: str) -> DataFrame:
    """Load the saved table of one run for reuse: write its ``word, cnt`` into a new folder and return them.

    Raises :class:`InvalidCountLine`, which names the first invalid line, before anything is written.
    """
    parsed = scan_word_counts(count_lines.where(F.col("run_id") == run_id), strict=True)
    _word_totals(parsed).select("word", "cnt").write.mode("errorifexists").parquet(out_dir)
    return count_lines.sparkSession.read.schema("word STRING, cnt BIGINT").parquet(out_dir)


def valid_counts(count_lines: DataFrame) -> DataFrame:
    """``run_id, word, cnt`` of the valid lines, each ``count_line_id`` once."""
    parsed = parse_count_lines(dedupe_count_lines(count_lines))
    return parsed.where("valid").select("run_id", "word", "cnt")


def with_count_line_reason(count_lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``reason``: 'blank', 'missing_count' or 'bad_count' for invalid lines, NULL for valid ones."""
    d = with_count_fields(count_lines, line_col)
    line = F.col(line_col)
    blank = line.isNull() | (F.length(F.trim(line, F.lit(COUNT_FIELD_SEPARATORS))) == 0)
    missing = (F.size("_fields") < 2) | (F.element_at("_fields", 1) == F.lit(""))
    reason = (
        F.when(blank, F.lit("blank"))
        .when(missing, F.lit("missing_count"))
        .when(F.col("_value").isNull(), F.lit("bad_count"))
    )
    return d.withColumn("reason", reason).drop("_fields", "_value")


def quarantine_count_lines(count_lines: DataFrame) -> DataFrame:
    """Invalid lines with a reason: ``count_line_id, run_id, line, reason``."""
    d = dedupe_count_lines(count_lines)
    return (
        with_count_line_reason(d)
        .where(F.col("reason").isNotNull())
        .select("count_line_id", "run_id", "line", "reason")
    )


def split_count_lines(
    spark: SparkSession, count_lines: DataFrame, quarantine_dir: str, valid_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write invalid lines to a quarantine table and valid ones as a parsed count table.

    Both outputs come from one parse, so every line lands in exactly one of
    them; existing folders are refused.  Returns both
    tables as read back.
    """
    d = cut_lineage(parse_count_lines(with_count_line_reason(dedupe_count_lines(count_lines))))
    d.where(F.col("reason").isNotNull()).select("count_line_id", "run_id", "line", "reason").write.mode(
        "errorifexists"
    ).parquet(quarantine_dir)
    d.where(F.col("reason").isNull()).select("run_id", "word", "cnt").write.mode(
        "errorifexists"
    ).parquet(valid_dir)
    return spark.read.parquet(quarantine_dir), spark.read.parquet(valid_dir)


def count_table_totals(count_lines: DataFrame) -> DataFrame:
    """Per run: ``n_lines, n_invalid, n_words, total`` of its saved count table.

    One aggregate per run after a per-(run, word) pre-aggregation, so a run
    with a huge table is combined map-side before its shuffle.
    """
    parsed = parse_count_lines(dedupe_count_lines(count_lines))
    per_word = parsed.groupBy("run_id", "word").agg(
        F.count("*").alias("n"),
        F.count_if(~F.col("valid")).alias("n_bad"),
        F.sum(F.when(F.col("valid"), F.col("cnt")).cast("decimal(38,0)")).alias("s"),
    )
    return per_word.groupBy("run_id").agg(
        F.sum("n").cast("bigint").alias("n_lines"),
        F.sum("n_bad").cast("bigint").alias("n_invalid"),
        F.count("word").alias("n_words"),
        F.coalesce(F.sum("s"), F.lit(0)).try_cast("bigint").alias("total"),
    )
