"""Repair of chat transcripts whose turns are missing, empty, repeated or out of order.

A sound transcript is an optional system turn followed by pairs of a user and an
assistant turn.  Turns are kept, given another role, deleted, or inserted, each at
a cost.  All ways to do so form a lattice: a node is a turn together with what the
repaired transcript ends with so far, an edge is an edit.

The cheapest way is found by an auction: each node has a price, a bound on what
the rest costs.  A path grows along the edge that fits its last node's price; where
none does, the price rises and the path shrinks by that node.  Turns are taken from
last to first, so a path ends as soon as it reaches nodes with final prices.  Edges
whose cost is just the difference of two prices are then followed from the first
turn on, the first letter of the alphabet where several fit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"

#: Cost of each edit, and of leaving a truncated turn in the transcript.
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

_BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"
_START, _SYSTEM, _USER, _ASSISTANT = range(4)  # what the repaired transcript ends with
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_DONE = -1


def examine_turns(turns: DataFrame) -> DataFrame:
    """Turns in order with what is wrong with each: ``place``, ``fault`` and ``illegal``.

    ``fault`` is ``blank`` (no text), ``duplicate`` (role and text as in an earlier
    turn), ``truncated`` (not closed by a full stop, exclamation or question mark),
    or null.  ``illegal`` marks a turn whose role does not follow from the one before.
    """
    text = F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    rows = rows.repartition("conv_id")
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = rows.withColumn("place", F.row_number().over(order))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    said = F.rtrim("text", F.lit(_BLANKS))
    fault = F.when(said == "", "blank").when(earlier, "duplicate").when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated")
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(Window.partitionBy("conv_id").orderBy("place")), initial)
    return rows.select("*", fault.alias("fault"), F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"))


def structure_counts(examined: DataFrame) -> DataFrame:
    """Per conversation the missing turn numbers (``gaps``) and how many turns have each fault."""
    new = F.col("turn") != F.coalesce(F.lag("turn").over(Window.partitionBy("conv_id").orderBy("place")), F.col("turn") - 1)
    rows = examined.withColumn("_new", new)
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_if("_new")
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    return rows.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).alias("gaps"), *faults, F.count_if("illegal").alias("illegal"))


def _edits(state: int, turn: tuple | None) -> list[tuple[str, int, int, bool]]:
    """Edits that fit in a state, by letter: letter, cost, next state, and whether the turn is used up.

    ``turn`` is (first letter of the role, fault), or None after the last turn.
    """
    following = _ASSISTANT if state == _USER else _USER
    insert = (INSERT, COSTS[INSERT], following, False)
    if turn is None:
        return [("", 0, _DONE, True), insert] if state in (_START, _ASSISTANT) else [insert]
    initial, fault = turn
    edits = [(DELETE, COSTS[DELETE], state, True), insert]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        if state == _START and initial == "s":
            edits.append((KEEP, COSTS[KEEP] + extra, _SYSTEM, True))
        elif initial == _ROLES[following][0]:
            edits.append((KEEP, COSTS[KEEP] + extra, following, True))
        edits.append((REROLE, COSTS[REROLE] + extra, following, True))
    return edits


@lru_cache(maxsize=100_000)
def _auction(turn: tuple | None, ahead: tuple[int, ...]) -> tuple[int, ...]:
    """Final prices of the four nodes before a turn, from the final prices after it."""
    prices = [0] * 4

    def onward(edit: tuple) -> int:
        _, cost, to, used = edit
        return cost + (0 if to == _DONE else ahead[to] if used else prices[to])

    for origin in range(4):
        path = [origin]
        while True:
            node = path[-1]
            best = min(_edits(node, turn), key=onward)
            if prices[node] < onward(best):  # no edge fits the price: raise it and take the node off the path
                prices[node] = onward(best)
                if len(path) > 1:
                    path.pop()
            elif best[3]:  # reached a node with a final price
                break
            else:
                path.append(best[2])
    return tuple(prices)


def prices_before(turn: tuple | None, ahead: tuple[int, ...]) -> tuple[int, ...]:
    """What the rest of the transcript costs from each state before a turn."""
    least = min(ahead)  # prices differ by little: without their common part few cases remain
    return tuple(p + least for p in _auction(turn, tuple(p - least for p in ahead)))


_AT_END = _auction(None, (0, 0, 0, 0))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batched(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def _price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to turns, sorted from last to first, the prices after each."""
    current: object = _price
    ahead = _AT_END
    for batch in batches:
        found = []
        columns = [batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("conv_id", "role", "fault")]
        for conv_id, role, fault in zip(*columns, strict=True):
            if conv_id != current:
                current, ahead = conv_id, _AT_END
            found.append(ahead)
            ahead = prices_before((role[:1], fault), ahead)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], names=[*batch.schema.names, "ahead"])


def _trace(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Edits of sorted, priced turns: conv_id, step, edit, cost, turn, role and text."""
    current: object = _trace
    state = step = 0

    def follow(turn: tuple | None, ahead: tuple[int, ...]) -> Iterator[tuple[str, int]]:
        nonlocal state, step
        while True:
            prices = prices_before(turn, ahead)
            for letter, cost, to, used in _edits(state, turn):
                rest = 0 if to == _DONE else ahead[to] if used else prices[to]
                if prices[state] == cost + rest:
                    break
            state = to
            if letter:
                step += 1
                yield letter, cost
            if used:
                return

    def close() -> Iterator[tuple]:
        for letter, cost in follow(None, (0, 0, 0, 0)):
            yield current, step, letter, cost, None, _ROLES[state], ""

    for conv_id, number, role, text, fault, ahead in rows:
        if conv_id != current:
            if current is not _trace:
                yield from close()
            current, state, step = conv_id, _START, 0
        for letter, cost in follow((role[:1], fault), tuple(ahead)):
            if letter == INSERT:
                yield conv_id, step, letter, cost, None, _ROLES[state], ""
            else:
                yield conv_id, step, letter, cost, number, _ROLES[state] if letter == REROLE else role, text
    if current is not _trace:
        yield from close()


def _in_tasks(df: DataFrame, step: Callable, fields: list[tuple[str, pa.DataType]], schema: str) -> DataFrame:
    return df.mapInArrow(lambda batches: _batched(step(_rows(batches)), pa.schema(fields)), schema)


def repair_conversations(examined: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation sound, from :func:`examine_turns`.

    One row per edit: ``conv_id``, ``step`` (from 1), ``edit`` (K, R, D or I for
    keep, other role, delete, insert), ``cost``, and the ``turn``, ``role`` and
    ``text`` that it leaves, or deletes.  Inserted turns are empty and have no number.
    Of equally cheap repairs, the one whose letters come first is taken.

    Turns are ordered by number (null first), then role and text.  Null roles and
    texts count as empty; an empty turn is always deleted, and so is a repeated
    row.  A null conv_id forms one conversation.

    The turns of a conversation pass through one task, since each edit depends on the
    turns around it, but are never held there: memory does not grow with their number.
    """
    rows = examined.select("conv_id", "place", "turn", "role", "text", "fault").withColumn("conv_id", F.col("conv_id").cast("bigint"))
    priced = rows.sortWithinPartitions("conv_id", F.desc("place"))
    priced = priced.mapInArrow(_price, "conv_id bigint, place int, turn bigint, role string, text string, fault string, ahead array<bigint>")
    priced = priced.sortWithinPartitions("conv_id", "place").drop("place")
    fields = [("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())]
    return _in_tasks(priced, _trace, fields, "conv_id bigint, step bigint, edit string, cost bigint, turn bigint, role string, text string")


def _summaries(rows: Iterator[tuple]) -> Iterator[tuple]:
    current: object = _summaries
    for conv_id, _, edit, cost, _, role, text in rows:
        if conv_id != current:
            if current is not _summaries:
                yield current, total, "".join(letters), digest.hexdigest()
            current, total, letters, digest, between = conv_id, 0, [], hashlib.sha256(), ""
        total += cost
        letters.append(edit)
        if edit != DELETE:
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
    if current is not _summaries:
        yield current, total, "".join(letters), digest.hexdigest()


def repair_summaries(examined: DataFrame) -> DataFrame:
    """Per conversation the ``cost`` of its repair, its edits as letters (``audit``) and a digest of the result.

    ``repaired_sha256`` is the digest of the repaired turns as ``role:text``, joined by line feeds.
    """
    edits = repair_conversations(examined).sortWithinPartitions("conv_id", "step")
    fields = [("conv_id", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())]
    return _in_tasks(edits, _summaries, fields, "conv_id bigint, cost bigint, audit string, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it, and how it is repaired."""
    examined = examine_turns(turns)
    counts = structure_counts(examined).withColumnRenamed("conv_id", "_id")
    summaries = repair_summaries(examined)
    joined = counts.join(summaries, F.col("_id").eqNullSafe(F.col("conv_id")))
    return joined.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
