"""Selecting the lines of a corpus from the raw line and file tables.

A corpus is a named collection of files.  Its lines are the ``text_lines``
rows whose file belongs to the collection and is not a hidden marker,
checksum or temporary file (last path segment starting with ``_`` or ``.``),
the same files a Hadoop or Spark text reader skips.  Lines delivered more than
once carry the same ``line_id`` and are kept once.

Plan shape: the catalogue of files is filtered first and joined to the lines
by ``file_id`` (broadcast when its size is checked to be small, else a
shuffle join that adaptive execution can split on the hot file), then one
shuffle on ``line_id`` removes re-delivered copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsift.functions.text import is_hidden_path
from wordsift.session import broadcast_if_small

LINE_COLUMNS = ("line_id", "file_id", "line_no", "text", "written_at", "arrived_at")


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` for a table whose rows sharing a key are identical copies.

    Because copies agree on every column, a distinct over the kept columns
    keeps one row per key.  Hash-partitioning on the key first makes that a
    single shuffle followed by a hash aggregate: no sort of whole lines (as
    ``dropDuplicates`` on a string payload would need) and no map-side pass
    over nearly unique keys.
    """
    return df.repartition(key).distinct()


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``; re-delivered copies are identical, so any one stands for all."""
    return drop_copies(lines, "line_id")


def corpus_file_map(files: DataFrame, corpora: Sequence[str] | None = None) -> DataFrame:
    """``(file_id, corpus)`` of the visible files of the named corpora (all non-null ones if None)."""
    f = files.where(F.col("corpus").isNotNull() & ~is_hidden_path("path"))
    if corpora is not None:
        f = f.where(F.col("corpus").isin(list(corpora)))
    return f.select("file_id", "corpus")


def corpus_lines(
    lines: DataFrame,
    files: DataFrame,
    corpora: Sequence[str] | None = None,
    columns: Sequence[str] = ("line_id", "file_id", "text"),
    copies: bool = False,
) -> DataFrame:
    """Distinct lines of the named corpora, with a ``corpus`` column.

    ``columns`` are the ``text_lines`` columns to keep (``line_id`` always
    is); only those travel through the de-duplicating shuffle.  With
    ``copies``, re-delivered lines stay and no text is shuffled: right for
    whatever only asks which words occur, not how often.
    """
    cols = list(dict.fromkeys(["line_id", *columns]))
    fmap = broadcast_if_small(corpus_file_map(files, corpora))
    joined = lines.select(*dict.fromkeys([*cols, "file_id"])).join(fmap, "file_id")
    chosen = joined.select(*cols, "corpus")
    return chosen if copies else dedupe_lines(chosen)


def tagged_lines(
    lines: DataFrame,
    files: DataFrame,
    corpus_a: str,
    corpus_b: str,
    columns: Sequence[str] = ("line_id", "text"),
) -> DataFrame:
    """Lines of two corpora as one input, ``src`` 1 for ``corpus_a`` and 2 for ``corpus_b``."""
    sel = corpus_lines(lines, files, [corpus_a, corpus_b], columns)
    src = F.when(F.col("corpus") == F.lit(corpus_a), F.lit(1)).otherwise(F.lit(2)).cast("int")
    cols = list(dict.fromkeys(["line_id", *columns]))
    return sel.select(src.alias("src"), *cols)
