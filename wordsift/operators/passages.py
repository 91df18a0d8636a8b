"""Passages that texts repeat word for word, of any length.

A passage is listed only if it cannot be extended: its occurrences neither all
follow the same word nor all precede the same word.  The places where such a
passage can begin are few and found by counting alone.  Sorted by what follows
them, places that share a passage stand next to each other, so one pass over
neighbours finds every passage with its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordsift.functions.text import WHITESPACE_VT, split_tokens
from wordsift.session import broadcast_if_small, cut_lineage

_SCHEMA = "passage string, n_tokens bigint, n_occurrences bigint, n_posts bigint"
_VARIED = object()  # stands for the word before a passage when there is no single one


class _Stretch:
    """Neighbouring places that share their first ``depth`` words."""

    __slots__ = ("depth", "places", "repeats", "before")

    def __init__(self, depth: int, places: int, repeats: int, before: object):
        self.depth, self.places, self.repeats, self.before = depth, places, repeats, before

    def add(self, part: _Stretch) -> None:
        self.places += part.places
        self.repeats += part.repeats
        if self.before != part.before:
            self.before = _VARIED


def _shared(a: list[str], b: list[str]) -> int:
    n = 0
    for x, y in zip(a, b, strict=False):
        if x != y:
            break
        n += 1
    return n


def _find(rows: Iterator[tuple], shortest: int) -> Iterator[tuple[str, int, int, int]]:
    """Passages of sorted places (start, rest, before, again).

    ``start`` is a hash of the first words, ``rest`` the text from the place on,
    ``before`` the word before it and ``again`` the rest at the previous place of the same post.
    Open stretches lie on a stack, shorter ones below: memory follows their
    nesting, not the number of places.
    """
    stack: list[_Stretch] = []
    last: _Stretch | None = None
    start, words = None, []

    def close(depth: int) -> Iterator[tuple[str, int, int, int]]:
        """End all stretches deeper than ``depth`` and add the last place to the one that goes on."""
        part = last
        while stack and stack[-1].depth > depth:
            done = stack.pop()
            done.add(part)
            if done.before is _VARIED:
                yield " ".join(words[: done.depth]), done.depth, done.places, done.places - done.repeats
            part = done
        if depth:
            if stack and stack[-1].depth == depth:
                stack[-1].add(part)
            else:
                stack.append(_Stretch(depth, part.places, part.repeats, part.before))

    for here, rest, before, again in rows:
        now = rest.split(" ")[:-1]
        if last is not None:
            depth = _shared(words, now) if here == start else 0
            yield from close(depth if depth >= shortest else 0)
        start, words, last = here, now, _Stretch(len(now), 1, 0, _VARIED if before is None else before)
        if again is not None and (depth := _shared(again.split(" ")[:-1], now)) >= shortest:
            next(s for s in reversed(stack) if s.depth == depth).repeats += 1  # one post less than places
    if last is not None:
        yield from close(0)


def repeated_passages(posts: DataFrame, shortest: int = 8) -> DataFrame:
    """Every passage of at least ``shortest`` words that occurs twice or more and cannot be extended.

    ``posts`` has ``post_id`` and ``text``.  Returns ``passage`` (its words with
    single spaces), ``n_tokens``, ``n_occurrences`` and ``n_posts``.  Occurrences may
    overlap.  Null texts have no words.

    Places that begin with the same ``shortest`` words pass through one task, in
    order and without being held there.
    """
    texts = posts.select("post_id", split_tokens("text", WHITESPACE_VT).alias("words")).where(F.size("words") >= shortest)
    places = texts.select("post_id", "words", F.explode(F.sequence(F.lit(1), F.size("words") - shortest + 1)).alias("place"))
    first = F.xxhash64(F.slice("words", F.col("place"), F.lit(shortest)))
    places = cut_lineage(places.select("post_id", "place", first.alias("start"), F.get("words", F.col("place") - 2).alias("before")))

    # If all places with the same first words follow the same word, every passage there begins earlier.
    starts = places.groupBy("start").agg(F.count("*").alias("n"), F.count("before").alias("inside"), F.min("before").alias("low"), F.max("before").alias("high"))
    starts = cut_lineage(starts.where("n > 1 and (inside < n or low != high)").select("start"))
    chosen = places.join(broadcast_if_small(starts), "start", "left_semi")
    chosen = chosen.groupBy("post_id").agg(F.collect_list(F.struct("place", "start", "before")).alias("places"))

    found = texts.join(broadcast_if_small(cut_lineage(chosen)), "post_id").select("post_id", "words", F.inline("places"))
    rest = F.concat(F.array_join(F.slice("words", F.col("place"), F.size("words")), " "), F.lit(" "))
    found = found.select("post_id", "place", "start", "before", rest.alias("rest")).repartition("start")
    again = F.lag("rest").over(Window.partitionBy("start", "post_id").orderBy("rest"))
    ordered = found.withColumn("again", again).select("start", "rest", "before", "again").sortWithinPartitions("start", "rest")

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        held: list[tuple] = []
        for passage in _find(rows, shortest):
            held.append(passage)
            if len(held) == 1000:
                yield _batch(held)
                held = []
        if held:
            yield _batch(held)

    return ordered.mapInArrow(passages, _SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["passage", "n_tokens", "n_occurrences", "n_posts"])
