"""Column expressions for splitting, measuring and ordering words.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of the word-count tokenizer: space, tab, LF, CR and form feed.
WHITESPACE = " \t\n\r\f"
# Separators of the common-words tokenizer: the same plus vertical tab.
WHITESPACE_VT = " \t\n\r\f\x0b"
# Field separators of saved count lines: space, tab, form feed, vertical tab.
COUNT_FIELD_SEPARATORS = " \t\f\x0b"
# Delimiters of the separator-aware word count used by the examples and tests.
DEFAULT_DELIMITERS = " \n.,:"


def char_class(chars: str, negate: bool = False) -> str:
    """A Java regex class matching any one of ``chars``, each taken literally."""
    if not chars:
        raise ValueError("the separator set is empty")
    body = "".join(f"\\x{{{ord(c):X}}}" for c in sorted(set(chars)))
    return f"[{'^' if negate else ''}{body}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(text: Column | str, separators: str = WHITESPACE_VT, trim: bool = True) -> Column:
    """Array of the maximal runs of characters outside ``separators``.

    With ``trim``, leading and trailing separators are removed first, so the
    only empty element left is the single one produced by an empty string and
    positions in the array are token positions.  Without it, a leading or
    trailing run adds an empty element at that end; callers that drop empty
    elements and need no positions save the trim.  NULL text gives a NULL
    array and so no tokens.
    """
    t = F.trim(_col(text), F.lit(separators)) if trim else _col(text)
    return F.split(t, char_class(separators) + "+")


def code_points(word: Column | str) -> Column:
    """Length in Unicode code points (an emoji counts 1)."""
    return F.char_length(_col(word))


def utf16_length(word: Column | str) -> Column:
    """Length in UTF-16 code units (a character above U+FFFF counts 2)."""
    return (F.octet_length(F.encode(_col(word), "UTF-16BE")) / 2).cast("int")


def utf16_key(word: Column | str) -> Column:
    """Binary sort key that orders strings by UTF-16 code units."""
    return F.encode(_col(word), "UTF-16BE")


def last_path_segment(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def is_hidden_path(path: Column | str) -> Column:
    """True for marker, checksum and temporary files (last segment starts with '_' or '.')."""
    seg = last_path_segment(path)
    return seg.startswith("_") | seg.startswith(".")


def is_signed_decimal(s: Column | str) -> Column:
    """An optional sign followed by ASCII decimal digits and nothing else."""
    return F.coalesce(_col(s).rlike(r"^[+-]?[0-9]+\z"), F.lit(False))


def to_bigint_checked(s: Column | str) -> Column:
    """The signed 64-bit value of a decimal string, NULL when it is not one or overflows."""
    return F.when(is_signed_decimal(s), _col(s).try_cast("bigint"))


def is_ascii_blank(s: Column | str) -> Column:
    """NULL, empty, or only ASCII whitespace (space, tab, LF, CR, form feed, vertical tab)."""
    c = _col(s)
    return c.isNull() | (F.length(F.trim(c, F.lit(WHITESPACE_VT))) == 0)


def split_count_line(line: Column | str) -> Column:
    """Raw fields of a saved ``word<TAB>count`` line, split on runs of space, tab, form feed, vertical tab.

    Line breaks are not separators, so a trailing CR stays in the last field.
    A leading run gives an empty first field; see :func:`drop_trailing_empty`.
    """
    return F.split(_col(line), char_class(COUNT_FIELD_SEPARATORS) + "+", -1)


def drop_trailing_empty(parts: Column | str) -> Column:
    """The fields without trailing empty ones.

    Runs of separators are merged, so an empty field can only be the first
    (leading run) or the last (trailing run); a line of separators only gives
    two empty fields, both trailing.  ``parts`` should be a column reference:
    it is read several times.
    """
    p = _col(parts)
    n = F.size(p)
    kept = F.when((n > 0) & (F.element_at(p, -1) == F.lit("")), F.slice(p, 1, n - 1)).otherwise(p)
    all_empty = (F.size(kept) == 1) & (F.element_at(kept, 1) == F.lit(""))
    return F.when(all_empty, F.array().cast("array<string>")).otherwise(kept)
