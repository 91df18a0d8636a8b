"""Plain-text files: reading corpora and writing and re-reading result files.

Readers use Spark's text source, which splits large files across tasks,
accepts LF, CR and CRLF line ends and skips files whose names start with
``_`` or ``.`` (markers, checksums, temporary files).  Writers produce text
lines built with ``concat_ws``: no header, quoting or escaping, even for
words holding quotes, commas or backslashes.  An existing output folder is
refused, never overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsift.operators.numbering import number_rows


def read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line of a file or folder (several paths read as one input): ``text``."""
    plist = [paths] if isinstance(paths, str) else list(paths)
    if not plist:
        raise ValueError("no input paths")
    return spark.read.text(plist).withColumnRenamed("value", "text")


def read_tagged_text_lines(spark: SparkSession, path_a: str, path_b: str) -> DataFrame:
    """Lines of two inputs as one, ``src`` 1 for the first and 2 for the second."""
    a = read_text_lines(spark, path_a).select(F.lit(1).alias("src"), "text")
    b = read_text_lines(spark, path_b).select(F.lit(2).alias("src"), "text")
    return a.unionByName(b)


def read_numbered_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines with their 1-based position across the files read in name order: ``pos, text``.

    Each file split is read by one task in line order; lines are ordered by
    (file, split start, order within the task) and numbered with the
    distributed numbering, so no single task sees all lines.
    """
    plist = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.text(plist).select(
        F.col("value").alias("text"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    numbered = number_rows(raw, [F.col("_file"), F.col("_block"), F.col("_seq")])
    return numbered.select("pos", "text")


def write_lines(lines: DataFrame, out_dir: str, single_file: bool = False) -> None:
    """Write a one-column DataFrame of strings as text lines into a new folder.

    ``single_file`` writes one part file; the caller's row order is kept when
    ``lines`` is already ordered within one partition (as after a global sort
    and limit).
    """
    col = lines.columns[0]
    out = lines.select(F.col(col).alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(out_dir)


def write_lines_by(lines: DataFrame, folder_by: str, order_by: str, out_dir: str) -> None:
    """Write the column ``line`` into one folder per value of ``folder_by``, ordered by ``order_by``.

    Ranges of both columns are dealt to tasks: a large folder gets several part
    files, whose names follow the order, and small ones share a task.
    """
    placed = lines.repartitionByRange(folder_by, order_by).sortWithinPartitions(folder_by, order_by)
    placed.select(folder_by, F.col("line").alias("value")).write.mode("errorifexists").partitionBy(folder_by).text(out_dir)


def sink_word_counts(counts: DataFrame, out_dir: str, sort: bool = False) -> None:
    """Write ``word<TAB>cnt`` lines; with ``sort`` the part files follow word order."""
    df = counts.orderBy("word") if sort else counts
    write_lines(df.select(F.concat_ws("\t", "word", F.col("cnt").cast("string")).alias("line")), out_dir)


def sink_ranked_words(ranked: DataFrame, out_dir: str) -> None:
    """Write ranked ``cnt<TAB>word`` lines as one file in rank order.

    ``ranked`` must be a bounded, ordered result such as a top-k (one
    partition after ``TakeOrderedAndProject``).
    """
    lines = ranked.select(F.concat_ws("\t", F.col("cnt").cast("string"), "word").alias("line"))
    write_lines(lines, out_dir, single_file=True)


def read_word_count_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw lines of saved count files as ``line``, ready for the count-line parser."""
    return read_text_lines(spark, paths).withColumnRenamed("text", "line")


def spread_rows(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread rows evenly over ``partitions`` tasks (default: twice the cluster's cores).

    For sources that cannot be split (a Parquet file with one large row
    group, a compressed text file): without it one task reads and tokenizes
    everything.  It costs one round-robin shuffle of the input, so use it only
    for such inputs; a source made of many files or row groups is already
    read in parallel, and jobs that remove re-delivered lines shuffle by
    ``line_id`` before tokenizing anyway.
    """
    n = partitions or 2 * df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n)
