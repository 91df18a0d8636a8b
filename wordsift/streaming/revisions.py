"""Word counts of posts that are edited, moved and withdrawn while they arrive.

The job remembers the newest version of every post.  When a newer one arrives, the
words of the old version are taken back and those of the new one added, so the
counts are right after each batch without reading any post again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wordsift.functions.text import WHITESPACE_VT
from wordsift.operators.tokenize import tokenize
from wordsift.sources.tables import TABLE_SCHEMAS
from wordsift.streaming.jobs import StreamRun, counted_so_far, start_counting, use_rocksdb_state

#: Groups that posts are dealt to by a hash of their id.
POST_GROUPS = 8192

_POSTS = "post_id array<string>, version array<bigint>, change_id array<bigint>, corpus array<string>, text array<string>"


def _revise(key: tuple, changes: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Texts to take back (``sign`` -1) and to add (1) for one group of posts."""
    posts = {post: tuple(now) for post, *now in zip(*state.get, strict=True)} if state.exists else {}
    before = {}
    for part in changes:
        columns = (part[c].tolist() for c in ("post_id", "version", "change_id", "corpus", "text"))
        for post, *newer in zip(*columns, strict=True):
            now = posts.get(post)
            if now is None or tuple(newer[:2]) > now[:2]:
                before.setdefault(post, now)
                posts[post] = tuple(newer)
    if before:
        state.update(tuple(map(list, zip(*((post, *now) for post, now in posts.items()), strict=True))))
        signed = [(now, sign) for post, old in before.items() for now, sign in ((old, -1), (posts[post], 1))]
        rows = [(*now[2:], sign) for now, sign in signed if now and now[3] is not None]
        if rows:
            yield pd.DataFrame(rows, columns=["corpus", "text", "sign"])


def revised_word_counts(changes: DataFrame, groups: int = POST_GROUPS) -> DataFrame:
    """Streaming ``corpus, word, cnt`` over the current texts of all posts, from their changes.

    The newest change of a post is the one with the greatest version, then the
    greatest change_id.  Older versions that arrive later, and versions delivered
    again, change nothing.

    Posts are handled in ``groups``, as one call for each post takes far longer than
    the work on it.  A group's posts are read and written together, so a job whose
    batches touch few of very many posts does better with more groups.
    """
    counts = (F.col("action") != "withdraw") & F.col("corpus").isNotNull() & F.col("text").isNotNull()
    order = [F.coalesce(c, F.lit(-(2**63))).alias(c) for c in ("version", "change_id")]
    shown = [F.when(counts, F.col(c)).alias(c) for c in ("corpus", "text")]
    changes = changes.select(F.pmod(F.xxhash64("post_id"), F.lit(groups)).alias("group"), F.col("post_id").cast("string").alias("post_id"), *order, *shown)
    texts = changes.groupBy("group").applyInPandasWithState(
        _revise, "corpus string, text string, sign int", _POSTS, "append", GroupStateTimeout.NoTimeout
    )
    words = tokenize(texts, WHITESPACE_VT, keep=["corpus", "sign"], with_pos=False)
    return words.groupBy("corpus", "word").agg(F.sum("sign").alias("cnt"))


def start_revised_word_count(
    spark: SparkSession, landing: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None,
    groups: int = POST_GROUPS,
) -> StreamRun:
    """Each corpus's word counts while posts arrive and change: ``corpus, word, cnt``.

    Files in ``landing`` have the layout of the table of post changes.  A job
    that goes on from its checkpoint needs the ``groups`` it began with.
    """
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(TABLE_SCHEMAS["post_changes"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = start_counting(revised_word_counts(reader.parquet(landing), groups), checkpoint, "revised_word_count", available_now)
    return StreamRun(query, lambda: counted_so_far(spark, checkpoint, "cnt:bigint").where("cnt > 0"))
