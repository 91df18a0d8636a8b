"""Stop lists: sets of words removed before ranking.

Two layouts exist.  A *word list* may put several words on one line,
separated by any whitespace; every line counts and nothing is added.  A
*line list* treats each whole line as one entry, so a two-word phrase stays
one entry; only a trailing CR is removed.  Matching is always exact and
case-sensitive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsift.functions.text import WHITESPACE_VT, split_tokens


def _strip_one_cr(entry: str = "entry"):
    return F.regexp_replace(F.col(entry), r"\r\z", "")


def stopwords_from_entries(entries: DataFrame, entry_col: str = "entry") -> DataFrame:
    """Distinct words of a word list: entries split on runs of whitespace, empty pieces dropped."""
    words = entries.select(F.explode(split_tokens(entry_col, WHITESPACE_VT)).alias("word"))
    return words.where(F.col("word") != "").distinct()


def stopword_lines_from_entries(entries: DataFrame, entry_col: str = "entry") -> DataFrame:
    """Distinct entries of a line list: one trailing CR removed, empty entries dropped."""
    e = entries.select(_strip_one_cr(entry_col).alias("word"))
    return e.where(F.col("word") != "").distinct()


def stopword_pieces(stop_lines: DataFrame, list_name: str = "default") -> DataFrame:
    """The words of one list, repeats included: enough for an anti join, which ignores repeats.

    Skipping the distinct keeps the stop list a single map-only stage.
    """
    entries = stop_lines.where(F.col("list_name") == list_name)
    words = entries.select(F.explode(split_tokens("entry", WHITESPACE_VT)).alias("word"))
    return words.where(F.col("word") != "")


def load_stopwords(stop_lines: DataFrame, list_name: str = "default") -> DataFrame:
    """Stop words of one list in the ``stop_lines`` table, as ``(word)``."""
    return stopwords_from_entries(stop_lines.where(F.col("list_name") == list_name))


def load_stopword_files(stop_lines: DataFrame, list_names: Sequence[str]) -> DataFrame:
    """Merge several line lists of the ``stop_lines`` table into one distinct set of entries."""
    return stopword_lines_from_entries(stop_lines.where(F.col("list_name").isin(list(list_names))))


def read_stopwords_file(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Stop words from text files of the word-list layout."""
    paths = [path] if isinstance(path, str) else list(path)
    return stopwords_from_entries(spark.read.text(paths).withColumnRenamed("value", "entry"))


def read_stopword_line_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Entries of several text files of the line-list layout, merged."""
    return stopword_lines_from_entries(spark.read.text(list(paths)).withColumnRenamed("value", "entry"))
