"""Exact, consecutive row numbers in a total order, without a single-task window.

``row_number()`` over a window with no ``partitionBy`` moves every row to one
task, and one over a hot group does the same for that group.  Here rows are
range-partitioned and sorted by the full key (so a hot group spreads over
several tasks), each task numbers its own rows, and a small table of
per-task counts turns local numbers into global ones.

The sorted, locally numbered rows are checkpointed to the shared folder
first: the range boundaries come from sampling and the local numbers from the
order inside each task, so pinning them makes every later read agree.  The
offset table has one row per (task, group) pair that occurs, at most
``partitions + groups`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordsift.session import broadcast_if_small, cut_lineage


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    pos_col: str = "pos",
) -> DataFrame:
    """Add ``pos_col``: the 1-based position of each row in ``order_by`` order within its ``group_by`` group.

    ``order_by`` must be a total order within each group (ties make positions
    arbitrary but still consecutive).
    """
    group_cols = list(group_by)
    keys = [F.col(c) for c in group_cols] + [F.col(c) if isinstance(c, str) else c for c in order_by]
    local = (
        df.orderBy(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    local = cut_lineage(local)

    per_task = local.groupBy("_part", *group_cols).agg(
        F.count("*").alias("_n"), F.min("_mid").alias("_first")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).select(
        "_part", *group_cols, "_off", "_first"
    )
    numbered = local.join(broadcast_if_small(cut_lineage(offsets)), ["_part", *group_cols])
    pos = (F.col("_off") + (F.col("_mid") - F.col("_first")) + 1).cast("bigint")
    return numbered.withColumn(pos_col, pos).drop("_part", "_mid", "_off", "_first", "_n")
