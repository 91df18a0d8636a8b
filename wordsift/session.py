"""Session helpers: a shared work folder and size-checked broadcasts.

Jobs that cut lineage or write intermediate outputs need a folder every
executor can reach.  The cluster names it in ``spark.checkpoint.dir``; we read
that setting and only fall back to a fresh local folder when Spark runs in
local mode (tests, laptops).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Largest number of rows we are willing to ship to every executor.
DEFAULT_BROADCAST_ROWS = 200_000

# Bytes of text and nested values that a broadcast row may hold before it counts as more than one.
BROADCAST_ROW_BYTES = 256


def build_session(master: str = "local[*]", app: str = "wordsift", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces partitions at run time and
    splits skewed shuffle partitions; the UI stays off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate outputs.

    Uses the folder already registered with the SparkContext, else
    ``spark.checkpoint.dir``.  Only a local-mode session may fall back to a
    fresh temporary folder; on a cluster a machine-local folder would not be
    visible to other executors, so we refuse.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="wordsift-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared work folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/wordsift-work/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive the loss of an executor, unlike cached or
    locally checkpointed blocks, and pin results of non-deterministic
    expressions so that every later read sees the same rows.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _width(df: DataFrame) -> Column | None:
    """Bytes per row in columns of variable width; None if there are none."""
    wide = [f for f in df.schema if isinstance(f.dataType, (StringType, BinaryType, ArrayType, MapType, StructType))]
    sizes = [
        F.octet_length(f"`{f.name}`" if isinstance(f.dataType, (StringType, BinaryType)) else F.to_json(F.struct(f"`{f.name}`")))
        for f in wide
    ]
    return sum((F.coalesce(s, F.lit(0)).cast("bigint") for s in sizes), F.lit(0)) if sizes else None


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has at most ``max_rows`` rows of ordinary width.

    A row counts once more for each full ``BROADCAST_ROW_BYTES`` of text or nested
    values in it, which bounds the bytes as well.  The check runs like ``take``:
    it reads partitions until it has counted past ``max_rows`` or run out.  A
    bigger side is returned unchanged, so the optimizer falls back to a shuffle join.
    """
    if max_rows <= 0:
        return df
    width = _width(df)
    one = F.lit(1).alias("_one")
    if width is not None:
        times = F.least(F.lit(max_rows), F.floor(width / BROADCAST_ROW_BYTES)) + 1
        one = F.explode(F.array_repeat(F.lit(1), times.cast("int"))).alias("_one")
    return F.broadcast(df) if df.select(one).offset(max_rows).isEmpty() else df


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of ``totals``, a global aggregate of exactly one row, to every row of ``df``.

    The one-row table is broadcast, so no row of ``df`` moves.
    """
    key = "_totals_key"
    return df.withColumn(key, F.lit(0)).join(F.broadcast(totals.withColumn(key, F.lit(0))), key).drop(key)
