"""Posts that change after their first delivery: edits, moves and withdrawals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_posts(changes: DataFrame) -> DataFrame:
    """The newest change of every post that still has a text: ``post_id, corpus, text, written_at``.

    Newest is the greatest version, then the greatest change_id, whenever it
    arrived.  A withdrawn post is left out, even if older versions had a text.
    """
    change = F.struct("action", "corpus", "text", "written_at")
    newest = changes.groupBy("post_id").agg(F.max_by(change, F.struct("version", "change_id")).alias("now"))
    return newest.where("now.action != 'withdraw' and now.text is not null").select("post_id", "now.corpus", "now.text", "now.written_at")
