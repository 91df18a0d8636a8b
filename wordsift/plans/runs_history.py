"""Saved word counts of successful runs: the latest table per input, and run-to-run changes.

A word-count run's input is its first argument; a later run is one with a
greater ``(submitted_at, run_id)``.  Counts come from the run's saved
``word<TAB>count`` lines, invalid lines skipped and a word's counts within
one run added up.

The latest-counts table is a persistent, versioned folder keyed by input and
word.  Merging keeps, per key, the row of the latest run, so applying runs
in any order, or applying one twice, gives the same table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsift.operators.ranking import top_k_per_group
from wordsift.session import broadcast_if_small
from wordsift.sources.corpus import drop_copies
from wordsift.sources.count_tables import valid_counts

TABLE_COLUMNS = ["input_path", "word", "cnt", "run_id", "submitted_at"]


def successful_word_count_runs(job_runs: DataFrame) -> DataFrame:
    """``run_id, input_path, submitted_at`` of word-count runs that succeeded and name an input."""
    r = drop_copies(job_runs, "run_id").where(
        (F.col("job") == "word_count") & (F.upper(F.col("status")) == "SUCCEEDED") & (F.size("argv") > 0)
    )
    return r.select("run_id", F.get("argv", F.lit(0)).alias("input_path"), "submitted_at")


def run_word_counts(count_lines: DataFrame, runs: DataFrame) -> DataFrame:
    """``input_path, run_id, submitted_at, word, cnt`` of the given runs' valid saved counts."""
    counts = valid_counts(count_lines).groupBy("run_id", "word").agg(
        F.sum(F.col("cnt").cast("decimal(38,0)")).try_cast("bigint").alias("cnt")
    )
    return counts.join(broadcast_if_small(runs), "run_id")


def merge_latest(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Per (input, word), the row of the latest run among the table and the updates."""
    rows = updates.select(*TABLE_COLUMNS)
    if current is not None:
        rows = current.select(*TABLE_COLUMNS).unionByName(rows)
    latest = rows.groupBy("input_path", "word").agg(
        F.max(F.struct("submitted_at", "run_id", "cnt")).alias("_r")
    )
    return latest.select(
        "input_path",
        "word",
        F.col("_r.cnt").alias("cnt"),
        F.col("_r.run_id").alias("run_id"),
        F.col("_r.submitted_at").alias("submitted_at"),
    )


class LatestCountsTable:
    """A folder of versions ``v=<n>`` of the latest-counts table.

    A version is written completely before it becomes visible: readers take
    the highest version listed in the ``commits`` table, which gains a row
    only after the version's data is written.  A failed merge leaves an
    unlisted folder that the next attempt replaces.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/commits")
        except AnalysisException as e:
            # The folder does not exist before the first merge.
            if "PATH_NOT_FOUND" in str(e):
                return None
            raise

    def version(self) -> int:
        c = self._commits()
        if c is None:
            return 0
        row = c.agg(F.max("version").alias("v")).first()
        return int(row["v"] or 0)

    def read(self) -> DataFrame | None:
        v = self.version()
        return self.spark.read.parquet(f"{self.root}/v={v}") if v else None

    def merge(self, updates: DataFrame) -> int:
        """Merge ``updates`` (table columns) and commit a new version; returns it."""
        v = self.version() + 1
        merged = merge_latest(self.read(), updates)
        merged.write.mode("overwrite").parquet(f"{self.root}/v={v}")
        self.spark.createDataFrame([(v,)], "version int").write.mode("append").parquet(f"{self.root}/commits")
        return v


def latest_word_counts(job_runs: DataFrame, count_lines: DataFrame) -> DataFrame:
    """``input_path, word, cnt, run_id`` computed in one pass, without a persistent table."""
    updates = run_word_counts(count_lines, successful_word_count_runs(job_runs))
    return merge_latest(None, updates).drop("submitted_at")


def diff_count_tables(job_runs: DataFrame, count_lines: DataFrame) -> DataFrame:
    """Words whose count changed between each input's two latest successful runs.

    Columns ``input_path, word, cnt_new, cnt_old``; a side lacking the word is NULL.
    """
    runs = successful_word_count_runs(job_runs)
    ranked = top_k_per_group(
        runs, ["input_path"], [F.col("submitted_at").desc(), F.col("run_id").desc()], 2, "_rank"
    )
    has_two = ranked.groupBy("input_path").agg(F.max("_rank").alias("_n")).where(F.col("_n") == 2)
    pair = ranked.join(has_two, "input_path", "left_semi")
    counts = run_word_counts(count_lines, pair.select("run_id", "input_path", "_rank"))
    both = counts.groupBy("input_path", "word").agg(
        F.max(F.when(F.col("_rank") == 1, F.col("cnt"))).alias("cnt_new"),
        F.max(F.when(F.col("_rank") == 2, F.col("cnt"))).alias("cnt_old"),
    )
    return both.where(~F.col("cnt_new").eqNullSafe(F.col("cnt_old"))).select(
        "input_path", "word", "cnt_new", "cnt_old"
    )
