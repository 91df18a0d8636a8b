"""An index of words: in which files each occurs, how often, and where first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INDEX_SCHEMA = "word STRING, file_id BIGINT, cnt BIGINT, first_line_no BIGINT"


def index_words(tokens: DataFrame) -> DataFrame:
    """One row per word and file from tokens with ``file_id`` and ``line_no``."""
    return tokens.groupBy("word", "file_id").agg(F.count("*").alias("cnt"), F.min("line_no").alias("first_line_no"))


def write_word_index(index: DataFrame, path: str, row_group_bytes: int = 8 << 20) -> None:
    """Write the index in word order into a new folder.

    Each file and each row group in it holds a range of words of its own, so its
    statistics tell a reader whether a word can be there.  The ranges follow word
    and file together: a word found in very many files spreads over several of them.
    """
    placed = index.repartitionByRange("word", "file_id").sortWithinPartitions("word", "file_id")
    placed.write.mode("errorifexists").option("parquet.block.size", row_group_bytes).parquet(path)


def read_word_index(spark: SparkSession, path: str) -> DataFrame:
    """The whole index."""
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def look_up(spark: SparkSession, path: str, words: Sequence[str]) -> DataFrame:
    """The index rows of some words; only row groups whose range holds one are read."""
    return read_word_index(spark, path).where(F.col("word").isin(list(words)))
