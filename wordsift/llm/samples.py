"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """At most about ``max_rows`` of ``docs`` joined with their row of ``labels`` by ``doc_id``.

    Labels are chosen by a hash of the doc_id, so a table gives the same sample
    each time.  They are few by construction and broadcast; texts are not
    shuffled.  Of several labels for a doc_id one is used.
    """
    share = min(1.0, max_rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).dropDuplicates(["doc_id"])
    return docs.join(F.broadcast(chosen), "doc_id")
