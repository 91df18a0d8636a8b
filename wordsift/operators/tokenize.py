"""Tokenizers and token filters.

Tokens are maximal runs of characters outside a separator set, kept exactly
as written: case, punctuation and other Unicode stay, so ``course`` and
``course,`` are different words.  Each tokenizer passes the caller's other
columns through and adds ``pos`` (1-based position of the token within its
line) and ``word``.

Plan shape: ``Generate`` (posexplode of a split) and ``Filter`` run in the
same whole-stage-codegen span as the scan; they never shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsift.functions.text import (
    WHITESPACE,
    WHITESPACE_VT,
    code_points,
    split_tokens,
    utf16_length,
)
from wordsift.session import broadcast_if_small


def tokenize(
    df: DataFrame,
    separators: str,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
    with_pos: bool = True,
) -> DataFrame:
    """Split ``text_col`` on runs of any character in ``separators``.

    ``keep`` lists the columns to pass through (default: all but the text).
    """
    if not separators:
        raise ValueError("the separator set is empty")
    keep = [c for c in df.columns if c != text_col] if keep is None else list(keep)
    # Positions need the trim; without them the empty end pieces are just dropped.
    arr = split_tokens(text_col, separators, trim=with_pos)
    if with_pos:
        out = df.select(*keep, F.posexplode(arr).alias("pos", "word"))
        out = out.withColumn("pos", (F.col("pos") + 1).cast("int"))
    else:
        out = df.select(*keep, F.explode(arr).alias("word"))
    return out.where(F.col("word") != "")


def tokenize_whitespace(df: DataFrame, text_col: str = "text", keep=None, with_pos: bool = True) -> DataFrame:
    """Split on space, tab, LF, CR and form feed; vertical tab stays inside tokens."""
    return tokenize(df, WHITESPACE, text_col, keep, with_pos)


def tokenize_regex(df: DataFrame, text_col: str = "text", keep=None, with_pos: bool = True) -> DataFrame:
    """Split on runs of whitespace including vertical tab, as the common-words job does."""
    return tokenize(df, WHITESPACE_VT, text_col, keep, with_pos)


def tokenize_pattern(
    df: DataFrame, pattern: str, text_col: str = "text", keep=None, with_pos: bool = True
) -> DataFrame:
    """Split on a caller's Java regular expression, dropping empty pieces."""
    if not pattern:
        raise ValueError("the separator pattern is empty")
    keep = [c for c in df.columns if c != text_col] if keep is None else list(keep)
    # Empty pieces may sit anywhere for a general pattern; drop them inside
    # the array so that positions count kept tokens only.
    arr = F.filter(F.split(F.col(text_col), pattern), lambda w: w != F.lit(""))
    if with_pos:
        out = df.select(*keep, F.posexplode(arr).alias("pos", "word"))
        return out.withColumn("pos", (F.col("pos") + 1).cast("int"))
    return df.select(*keep, F.explode(arr).alias("word"))


def tokenize_delimiters(
    df: DataFrame, delimiters: str, text_col: str = "text", keep=None, with_pos: bool = True
) -> DataFrame:
    """Split on any character of a literal delimiter set; every other character stays in tokens."""
    if not delimiters:
        raise ValueError("the separator set is empty")
    return tokenize(df, delimiters, text_col, keep, with_pos)


def filter_min_length(tokens: DataFrame, min_len: int = 5, utf16: bool = False, word_col: str = "word") -> DataFrame:
    """Keep tokens of at least ``min_len`` characters (code points, or UTF-16 units)."""
    length = utf16_length(word_col) if utf16 else code_points(word_col)
    return tokens.where(length >= min_len)


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame, word_col: str = "word") -> DataFrame:
    """Drop every token equal to a stop word (exact, case-sensitive anti join).

    The stop list is broadcast after a size check; a list too large for that
    is anti-joined with a shuffle instead.
    """
    # An anti join ignores repeated stop words, so the list needs no distinct.
    stop = broadcast_if_small(stopwords.select(F.col("word").alias("_stop")))
    kept = tokens.join(stop, tokens[word_col] == stop["_stop"], "left_anti")
    return kept.select(*tokens.columns)


def keep_words(
    tokens: DataFrame,
    stopwords: DataFrame | None,
    min_len: int = 5,
    utf16: bool = False,
) -> DataFrame:
    """Length filter, then stop-word removal: the cheap predicate runs first."""
    out = filter_min_length(tokens, min_len, utf16)
    return remove_stopwords(out, stopwords) if stopwords is not None else out
