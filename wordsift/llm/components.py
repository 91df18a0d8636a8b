"""Connected components of a link table, by repeated joins that keep every row small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsift.session import broadcast_if_small, cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b): every linked ``id`` with ``component``, the smallest id it is connected to.

    Alternates two steps until nothing changes: link a node's larger neighbours
    to its smallest neighbour, then its smaller ones.  The table never grows, and
    long chains shrink by about half per round.  Links with a null are left out.

    The smallest neighbours are written before they are joined: so the join either
    broadcasts them or has a shuffle of its own, which adaptive execution can split
    for a node with very many links.
    """
    edges = links.where("a is not null and b is not null and a != b")
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = cut_lineage(edges.distinct())
    before = None
    while before != (now := _fingerprint(edges)):
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        lowest = broadcast_if_small(cut_lineage(lowest))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        large = cut_lineage(large)
        lowest = broadcast_if_small(cut_lineage(large.groupBy("a").agg(F.min("b").alias("low"))))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = cut_lineage(small.where("a != b").distinct())
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component"))
    )


def _fingerprint(edges: DataFrame) -> tuple:
    hashed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.sum(F.shiftright(hashed, 20)), F.bit_xor(hashed)).first())
