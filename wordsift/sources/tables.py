"""Access to the input tables of a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table.  Readers only name the
columns a job needs, so Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Layouts of the input tables.  Declaring them spares a schema-inference job
# per read (footers are not opened on the driver) and pins the column types
# the jobs are written for.
TABLE_SCHEMAS = {
    "text_lines": "line_id BIGINT, file_id BIGINT, line_no BIGINT, text STRING, "
    "written_at TIMESTAMP_NTZ, arrived_at TIMESTAMP_NTZ",
    "corpus_files": "file_id BIGINT, corpus STRING, path STRING, encoding STRING, n_bytes BIGINT, "
    "modified_at TIMESTAMP_NTZ",
    "stop_lines": "entry_id BIGINT, list_name STRING, line_no INT, entry STRING",
    "count_lines": "count_line_id BIGINT, run_id BIGINT, part_file STRING, line STRING, written_at TIMESTAMP_NTZ",
    "result_lines": "result_line_id BIGINT, run_id BIGINT, side STRING, line_no BIGINT, line STRING",
    "post_changes": "change_id BIGINT, post_id BIGINT, version BIGINT, action STRING, corpus STRING, text STRING, "
    "written_at TIMESTAMP_NTZ, arrived_at TIMESTAMP_NTZ",
    "job_runs": "run_id BIGINT, job STRING, argv ARRAY<STRING>, submitted_at TIMESTAMP_NTZ, "
    "finished_at TIMESTAMP_NTZ, status STRING, restart_of BIGINT",
}


class Tables:
    """Lazily opened tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """The table, with its declared layout if it is one of the known tables."""
        reader = self.spark.read
        if name in TABLE_SCHEMAS:
            reader = reader.schema(TABLE_SCHEMAS[name])
        return reader.parquet(self.path(name))

    @property
    def text_lines(self) -> DataFrame:
        return self.read("text_lines")

    @property
    def corpus_files(self) -> DataFrame:
        return self.read("corpus_files")

    @property
    def stop_lines(self) -> DataFrame:
        return self.read("stop_lines")

    @property
    def count_lines(self) -> DataFrame:
        return self.read("count_lines")

    @property
    def result_lines(self) -> DataFrame:
        return self.read("result_lines")

    @property
    def job_runs(self) -> DataFrame:
        return self.read("job_runs")

    @property
    def post_changes(self) -> DataFrame:
        return self.read("post_changes")
