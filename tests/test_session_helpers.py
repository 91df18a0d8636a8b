"""Session helpers: size-checked broadcasts, one-row totals and spreading rows."""

import contextlib
import io

from pyspark.sql import functions as F

from wordsift.session import attach_totals, broadcast_if_small
from wordsift.sources.text_files import spread_rows


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_broadcast_only_below_the_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(5000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        joined = big.join(broadcast_if_small(small, max_rows=100), "k")
        assert "BroadcastHashJoin" in _plan(joined)
        not_small = big.join(broadcast_if_small(big.select("k"), max_rows=100), "k")
        assert "BroadcastHashJoin" not in _plan(not_small)
        assert joined.count() == 10 and not_small.count() == 5000
        # few rows, but one of them very wide; a null and a nested value count too
        for value, fits in (("repeat('x', 200)", True), ("repeat('x', 40000)", False), ("array_repeat(1, 40000)", False), ("cast(null as string)", True)):
            wide = big.join(broadcast_if_small(small.selectExpr("k", f"if(k = 3, {value}, null) as v"), max_rows=100), "k")
            assert ("BroadcastHashJoin" in _plan(wide)) == fits
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_attach_totals_and_spread_rows(spark):
    df = spark.range(100).withColumn("g", F.col("id") % 3)
    total = df.agg(F.count("*").alias("n"))
    out = attach_totals(df, total)
    assert out.select("n").distinct().collect()[0]["n"] == 100 and out.count() == 100
    spread = spread_rows(df.coalesce(1), 6)
    assert spread.rdd.getNumPartitions() == 6
    assert sorted(r["id"] for r in spread.collect()) == list(range(100))
