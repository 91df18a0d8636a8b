"""A batch word count that runs repeatedly and merges only newly arrived lines.

The persistent table lives in one folder:

* ``counts/v=<n>``  -- the full word-count table as of version n,
* ``seen/v=<n>``    -- the ``line_id`` values first processed by run n,
* ``commits``       -- one row per committed version: its number and the
  high-water mark of ``arrived_at`` it covers.

A run reads the last committed version, takes the lines that arrived after
its high-water mark and up to the run's own mark, drops line ids already
processed (so a copy arriving in a later run is not counted again), counts
them, and merges the counts by word into a new version.  Only after both
folders are written does it append the commit row; a run that fails before
that leaves the committed table untouched, and rerunning it rewrites the
same uncommitted folders and gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsift.functions.text import WHITESPACE_VT
from wordsift.operators.tokenize import tokenize
from wordsift.session import cut_lineage


class IncrementalWordCount:
    """The persistent word-count table of a repeated batch job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, sub: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{sub}")
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
                return None
            raise

    def last_commit(self) -> tuple[int, dt.datetime | None]:
        """(version, high-water mark) of the last committed run; (0, None) before the first."""
        commits = self._read("commits")
        if commits is None:
            return 0, None
        row = commits.orderBy(F.col("version").desc()).select("version", "high_water").first()
        return (0, None) if row is None else (int(row["version"]), row["high_water"])

    def counts(self) -> DataFrame | None:
        """The committed word-count table, ``word, cnt``."""
        v, _ = self.last_commit()
        return self._read(f"counts/v={v}") if v else None

    def prepare(self, lines: DataFrame, up_to: dt.datetime) -> tuple[int, dt.datetime]:
        """Write the next version's folders without committing it; returns (version, mark)."""
        v, hwm = self.last_commit()
        if hwm is not None and up_to < hwm:
            raise ValueError(f"high-water mark {up_to} is before the committed one {hwm}")
        window = F.col("arrived_at") <= F.lit(up_to)
        if hwm is not None:
            window = window & (F.col("arrived_at") > F.lit(hwm))
        new = lines.where(window).select("line_id", "text").dropDuplicates(["line_id"])
        seen = self._read("seen")
        if seen is not None:
            done = seen.where(F.col("v") <= v).select("line_id")
            new = new.join(done, "line_id", "left_anti")
        new = cut_lineage(new)  # read twice
        new.select("line_id").write.mode("overwrite").parquet(f"{self.root}/seen/v={v + 1}")

        fresh = tokenize(new, WHITESPACE_VT, keep=[], with_pos=False).groupBy("word").agg(F.count("*").alias("cnt"))
        old = self.counts()
        if old is not None:
            merged = (
                old.unionByName(fresh).groupBy("word").agg(F.sum("cnt").cast("bigint").alias("cnt"))
            )
        else:
            merged = fresh
        merged.write.mode("overwrite").parquet(f"{self.root}/counts/v={v + 1}")
        return v + 1, up_to

    def commit(self, version: int, high_water: dt.datetime) -> None:
        row = self.spark.createDataFrame([(version, high_water)], "version INT, high_water TIMESTAMP_NTZ")
        row.write.mode("append").parquet(f"{self.root}/commits")

    def run(self, lines: DataFrame, up_to: dt.datetime) -> int:
        """One scheduled run: merge lines arrived up to ``up_to`` and commit; returns the version."""
        version, mark = self.prepare(lines, up_to)
        self.commit(version, mark)
        return version
