"""Tokenizers against a plain Python split, on random lines with every awkward character."""

import random
import re

from wordsift.functions.text import DEFAULT_DELIMITERS, WHITESPACE, WHITESPACE_VT
from wordsift.operators.tokenize import filter_min_length, tokenize, tokenize_pattern

# Letters, punctuation, every separator, no-break and ideographic spaces,
# emoji, a combining mark and regex metacharacters.
ALPHABET = list("abcXYZ,.:;'(") + [" ", "\t", "\n", "\r", "\f", "\x0b", "\xa0", "　", "\U0001F600", "é", "ß", "\\", "[", "]", "|"]


def random_lines(n, seed=1):
    rnd = random.Random(seed)
    lines = []
    for i in range(n):
        length = rnd.choice([0, 1, 2, 5, 20, 60])
        lines.append((i, "".join(rnd.choice(ALPHABET) for _ in range(length))))
    lines.append((n, None))
    return lines


def expected_tokens(lines, separators):
    pattern = re.compile("[^" + re.escape(separators) + "]+")
    out = set()
    for line_id, text in lines:
        for pos, m in enumerate(pattern.findall(text or ""), start=1):
            out.add((line_id, pos, m))
    return out


def test_tokenizers_match_python_split(spark):
    lines = random_lines(300)
    df = spark.createDataFrame(lines, "line_id bigint, text string")
    for separators in (WHITESPACE, WHITESPACE_VT, DEFAULT_DELIMITERS, ".|\\[]"):
        got = {(r["line_id"], r["pos"], r["word"]) for r in tokenize(df, separators, keep=["line_id"]).collect()}
        assert got == expected_tokens(lines, separators), repr(separators)
        words = sorted(r["word"] for r in tokenize(df, separators, keep=["line_id"], with_pos=False).collect())
        assert words == sorted(w for _, _, w in expected_tokens(lines, separators))


def test_regex_tokenizer_and_length_filter(spark):
    lines = random_lines(200, seed=2)
    df = spark.createDataFrame(lines, "line_id bigint, text string")
    got = {(r["line_id"], r["pos"], r["word"]) for r in tokenize_pattern(df, r"[,.:]+", keep=["line_id"]).collect()}
    expected = set()
    for line_id, text in lines:
        pieces = [p for p in re.split(r"[,.:]+", text or "") if p]
        expected.update((line_id, i, p) for i, p in enumerate(pieces, start=1))
    assert got == expected
    long = {(r["line_id"], r["pos"]) for r in filter_min_length(tokenize(df, WHITESPACE_VT, keep=["line_id"])).collect()}
    assert long == {(i, p) for i, p, w in expected_tokens(lines, WHITESPACE_VT) if len(w) >= 5}
