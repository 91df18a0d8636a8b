"""Words that suddenly become frequent for some hours.

In each hour a word is either at its usual share of all tokens or at twice that
share.  What the second state explains better is the hour's gain; a burst must
gain more than the logarithm of the number of hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordsift.session import attach_totals, broadcast_if_small, cut_lineage

_SPAN = "struct<start:timestamp_ntz,end:timestamp_ntz,cnt:bigint,weight:double>"


def hourly_counts(tokens: DataFrame) -> DataFrame:
    """``word, hour, cnt`` of tokens with ``written_at``."""
    dated = tokens.where("written_at is not null")
    return dated.groupBy("word", F.date_trunc("hour", "written_at").cast("timestamp_ntz").alias("hour")).agg(F.count("*").alias("cnt"))


def _best_spans(hours: Column, rate: Column, price: Column) -> Column:
    """The spans of highest gain, from a word's sorted hours (hour, cnt, total and before, the tokens of earlier hours).

    Goes through the hours once with two states: the best choice so far whose last
    span is closed, and the best whose last span ends in this hour.  Choices compare
    by gain, then by fewer hours.
    """

    def step(state: Column, hour: Column) -> Column:
        gain = hour["cnt"] * F.log(F.lit(2.0)) + (hour["total"] - hour["cnt"]) * rate
        closed, running = state["closed"], state["running"]
        between = (hour["before"] - running["reach"]) * rate + gain  # hours without the word count, too
        reach = (hour["before"] + hour["total"]).alias("reach")
        begun = F.struct(
            (closed["gain"] - price + gain).alias("gain"), (closed["fewer"] - 1).alias("fewer"), closed["spans"].alias("spans"),
            F.struct(hour["hour"].alias("start"), hour["hour"].alias("end"), hour["cnt"].alias("cnt"), gain.alias("weight")).alias("span"), reach,
        )
        span = running["span"]
        passed = F.timestamp_diff("HOUR", span["end"], hour["hour"])
        longer = F.struct(
            (running["gain"] + between).alias("gain"), (running["fewer"] - passed).alias("fewer"), running["spans"].alias("spans"),
            F.struct(span["start"].alias("start"), hour["hour"].alias("end"), (span["cnt"] + hour["cnt"]).alias("cnt"), (span["weight"] + between).alias("weight")).alias("span"), reach,
        )
        now = F.greatest(begun, longer)
        ended = F.struct(now["gain"].alias("gain"), now["fewer"].alias("fewer"), F.concat(now["spans"], F.array(now["span"])).alias("spans"))
        return F.struct(F.greatest(closed, ended).alias("closed"), now.alias("running"))

    nothing = f"gain:double,fewer:bigint,spans:array<{_SPAN}>"
    first = F.expr("timestamp_ntz'1970-01-01 00:00:00'")
    closed = F.struct(F.lit(0.0), F.lit(0), F.array().cast(f"array<{_SPAN}>")).cast(f"struct<{nothing}>")
    no_span = F.struct(first, first, F.lit(0), F.lit(0.0)).cast(_SPAN)
    running = F.struct(F.lit(float("-inf")), F.lit(0), F.array().cast(f"array<{_SPAN}>"), no_span, F.lit(0)).cast(f"struct<{nothing},span:{_SPAN},reach:bigint>")
    return F.aggregate(hours, F.struct(closed.alias("closed"), running.alias("running")), step, lambda state: state["closed"]["spans"])


def bursting_words(counts: DataFrame) -> DataFrame:
    """Bursts of each word from its hourly counts: ``word, start_hour, end_hour, cnt, weight``.

    Per word those separate spans of hours are chosen whose gains, less the price of
    each, sum up highest.  A word that makes up half of all tokens has none.

    One row per word gathers its hours, so a row grows with the length of time
    covered, never with the number of posts.  Words too rare to pay for a burst
    are left out before that.
    """
    counts = cut_lineage(counts)
    hours = counts.groupBy("hour").agg(F.sum("cnt").alias("total"))
    # one row per hour of the whole time
    before = F.coalesce(F.sum("total").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = cut_lineage(hours.withColumn("before", before))
    span = F.timestamp_diff("HOUR", F.min("hour"), F.max("hour")) + 1
    overall = hours.agg(F.sum("total").alias("all"), F.log(span.cast("double")).alias("price"))

    words = attach_totals(counts.groupBy("word").agg(F.sum("cnt").alias("n")), overall)
    words = words.where((F.col("n") * F.log(F.lit(2.0)) > F.col("price")) & (F.col("n") * 2 < F.col("all")))
    share = F.col("n") / F.col("all")
    words = cut_lineage(words.select("word", "price", F.log((1 - 2 * share) / (1 - share)).alias("rate")))
    rows = counts.join(broadcast_if_small(words), "word").join(broadcast_if_small(hours), "hour")
    series = rows.groupBy("word", "price", "rate").agg(F.sort_array(F.collect_list(F.struct("hour", "cnt", "total", "before"))).alias("hours"))
    found = series.select("word", F.inline(_best_spans(F.col("hours"), F.col("rate"), F.col("price"))).alias("start_hour", "end_hour", "cnt", "weight"))
    return found.select("word", "start_hour", "end_hour", "cnt", "weight")
