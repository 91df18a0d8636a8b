"""Comparing result files by alignment, so that one inserted line is one difference.

What two files have in common at their beginning and end is matched in Spark; only
the stretch between is gathered per run and aligned exactly.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsift.operators.compare import nonblank_numbered
from wordsift.session import broadcast_if_small, cut_lineage


def matches(expected: Sequence[Hashable], actual: Sequence[Hashable]) -> list[tuple[int, int]]:
    """The longest matching of equal items in order; of several the one with the earliest positions.

    Positions in ``expected`` are compared first, then those in ``actual``.  The
    lengths reachable from each pair of positions are kept as one bit per pair.
    """
    size = len(actual)
    places: dict[Hashable, list[int]] = defaultdict(list)
    bits: dict[Hashable, int] = defaultdict(int)
    for j, item in enumerate(actual):
        places[item].append(j)
        bits[item] |= 1 << (size - 1 - j)
    full = (1 << size) - 1
    rows = [full]
    for item in reversed(expected):
        row = rows[-1]
        common = row & bits.get(item, 0)
        rows.append(((row + common) | (row - common)) & full)
    rows.reverse()

    def longest(i: int, j: int) -> int:
        return (size - j) - (rows[i] & ((1 << (size - j)) - 1)).bit_count()

    found, j, left = [], 0, longest(0, 0)
    for i, item in enumerate(expected):
        if not left:
            break
        held = places.get(item, [])
        k = bisect_left(held, j)
        if k < len(held) and longest(i + 1, held[k] + 1) == left - 1:
            found.append((i, held[k]))
            j, left = held[k] + 1, left - 1
    return found


def _unmatched(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("pos")
    sides = {s: rows[rows["side"] == s] for s in ("expected", "actual")}
    found = matches(*[[tuple(f) for f in side["fields"]] for side in sides.values()])
    kept = [side.drop(side.index[[pair[k] for pair in found]]) for k, side in enumerate(sides.values())]
    return pd.concat(kept)[["run_id", "side", "pos", "line"]]


def _first_difference(rows: DataFrame, place: str) -> DataFrame:
    """Per run the first ``place`` where the two files differ or hold a line marked as ``repeated``."""
    sides = [F.max(F.when(F.col("side") == s, F.col("fields"))).alias(s) for s in ("expected", "actual")]
    pairs = rows.groupBy("run_id", place).agg(*sides, F.max("repeated").alias("repeated"))
    differs = ~F.col("expected").eqNullSafe(F.col("actual")) | F.col("repeated")
    return broadcast_if_small(cut_lineage(pairs.where(differs).groupBy("run_id").agg(F.min(place).alias("_first"))))


def diff_results_aligned(result_lines: DataFrame) -> DataFrame:
    """Lines of a run's two files that have no counterpart: ``run_id, side, pos, line``.

    Blank lines are left out and spacing is ignored.  As many lines as possible are
    matched in order, the earliest where there is a choice.  A changed line gives
    a row for each side.

    Memory for aligning a stretch is one bit per pair of its lines, 12 MB for two
    files that differ throughout 10,000 lines.
    """
    lines = nonblank_numbered(result_lines).where(F.col("side").isin("expected", "actual"))
    lines = cut_lineage(lines.select("run_id", "side", "pos", "line", "fields"))
    start = _first_difference(lines.withColumn("repeated", F.lit(False)), "pos")
    rest = lines.join(start, "run_id").where("pos >= _first").drop("_first")

    # From the end, a pair is certain only if neither file repeats its line in what is left.
    last = broadcast_if_small(cut_lineage(rest.groupBy("run_id", "side").agg(F.max("pos").alias("_last"))))
    rest = rest.join(last, ["run_id", "side"]).withColumn("back", F.col("_last") - F.col("pos")).drop("_last")
    key = ["run_id", "side", "fields"]
    several = broadcast_if_small(cut_lineage(rest.groupBy(*key).count().where("count > 1").select(*key, F.lit(True).alias("repeated"))))
    marked = rest.join(several, key, "left").withColumn("repeated", F.coalesce("repeated", F.lit(False)))
    end = _first_difference(marked, "back")
    middle = rest.join(end, "run_id").where("back >= _first").select("run_id", "side", "pos", "line", "fields")
    return middle.groupBy("run_id").applyInPandas(_unmatched, "run_id bigint, side string, pos bigint, line string")
