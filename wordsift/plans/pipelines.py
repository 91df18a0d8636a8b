"""Building blocks that turn the input tables into tokens, counts and scores.

These compose the sources and operators into the shapes most jobs share:
the tokens of chosen corpora, the kept (long, non-stop) tokens of two
tagged corpora, and the common-words score.  All are lazy DataFrames;
Catalyst fuses the steps, prunes the columns each job does not read and
pushes the corpus filter into the file-catalogue scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsift.functions.text import WHITESPACE_VT
from wordsift.operators.counting import common_words, count_by_source
from wordsift.operators.tokenize import keep_words, tokenize
from wordsift.sources.corpus import corpus_lines, dedupe_lines, tagged_lines
from wordsift.sources.stoplists import stopword_pieces
from wordsift.sources.tables import Tables

# The two corpora compared by default, and the stop list applied.
CORPUS_A = "newswire"
CORPUS_B = "forum"
STOP_LIST = "default"
MIN_LEN = 5


def stopwords(t: Tables, list_name: str = STOP_LIST) -> DataFrame:
    """Stop words to anti-join against (repeats are harmless there)."""
    return stopword_pieces(t.stop_lines, list_name)


def all_lines(t: Tables, columns: Sequence[str] = ("line_id", "text")) -> DataFrame:
    """Every distinct line of the table, whatever its file."""
    cols = list(dict.fromkeys(["line_id", *columns]))
    return dedupe_lines(t.text_lines.select(*cols))


def all_tokens(
    t: Tables, separators: str = WHITESPACE_VT, keep: Sequence[str] = ("line_id",), with_pos: bool = False
) -> DataFrame:
    """Tokens of every distinct line of the table."""
    lines = all_lines(t, [*keep, "text"])
    return tokenize(lines, separators, keep=list(keep), with_pos=with_pos)


def corpus_tokens(
    t: Tables,
    corpora: Sequence[str] | None = None,
    separators: str = WHITESPACE_VT,
    keep: Sequence[str] = ("corpus",),
    with_pos: bool = False,
    copies: bool = False,
) -> DataFrame:
    """Tokens of the named corpora (all if None), with ``corpus``; re-delivered lines count once unless ``copies``."""
    line_cols = [c for c in keep if c not in ("corpus",)]
    lines = corpus_lines(t.text_lines, t.corpus_files, corpora, [*line_cols, "text"], copies)
    return tokenize(lines, separators, keep=list(keep), with_pos=with_pos)


def kept_corpus_tokens(
    t: Tables,
    corpora: Sequence[str] | None = None,
    keep: Sequence[str] = ("corpus",),
    min_len: int = MIN_LEN,
    copies: bool = False,
) -> DataFrame:
    """Long, non-stop tokens of the named corpora."""
    return keep_words(corpus_tokens(t, corpora, keep=keep, copies=copies), stopwords(t), min_len)


def tagged_tokens(
    t: Tables, corpus_a: str = CORPUS_A, corpus_b: str = CORPUS_B, with_pos: bool = False
) -> DataFrame:
    """Tokens of two corpora tagged ``src`` 1 or 2 (with ``line_id``)."""
    lines = tagged_lines(t.text_lines, t.corpus_files, corpus_a, corpus_b)
    return tokenize(lines, WHITESPACE_VT, keep=["src", "line_id"], with_pos=with_pos)


def kept_tagged_tokens(
    t: Tables,
    corpus_a: str = CORPUS_A,
    corpus_b: str = CORPUS_B,
    min_len: int = MIN_LEN,
    utf16: bool = False,
    with_pos: bool = False,
) -> DataFrame:
    """Tagged tokens of at least ``min_len`` characters that are not stop words."""
    return keep_words(tagged_tokens(t, corpus_a, corpus_b, with_pos), stopwords(t), min_len, utf16)


def source_counts(t: Tables, corpus_a: str = CORPUS_A, corpus_b: str = CORPUS_B, utf16: bool = False) -> DataFrame:
    """``word, cnt_a, cnt_b`` of the kept tokens of two corpora."""
    return count_by_source(kept_tagged_tokens(t, corpus_a, corpus_b, utf16=utf16))


def common_scores(t: Tables, corpus_a: str = CORPUS_A, corpus_b: str = CORPUS_B, utf16: bool = False) -> DataFrame:
    """``word, cnt``: the common-words score of two corpora."""
    return common_words(source_counts(t, corpus_a, corpus_b, utf16))


def corpus_names(t: Tables) -> DataFrame:
    """Every non-null corpus of the file catalogue, one row each."""
    return t.corpus_files.where(F.col("corpus").isNotNull()).select("corpus").distinct()
