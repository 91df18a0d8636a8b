"""Dropping lines that many documents share, found with a log-template tree.

Like log lines, boilerplate repeats with small changes: numbers, dates, names.
Tokens with a digit or an at-sign count as one wildcard from the start.  A plain
word becomes a wildcard only if the rest of its line occurs with many different
words in its place.  To find such lines without comparing all, a tree sorts them
into leaves by their number of tokens and their leading or trailing tokens; only
lines of well-filled leaves are tried with each word left out.

Whether a template recurs by chance depends on what it says: the longer it is,
the fewer documents suffice.  The rule is the same for lines of all lengths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsift.operators.ranking import top_k_per_group
from wordsift.session import broadcast_if_small, cut_lineage, fresh_dir

#: Leading or trailing tokens that choose a leaf; lines of fewer than twice as many use half of theirs.
DEPTH = 3

#: Different words that must occur in one place before it counts as a field.
FIELD_VALUES = 8

#: Characters that the repetitions of a template must show in all; a field costs as many.
EVIDENCE = 18

_LINES = "doc_id bigint, key bigint, line int, template bigint, chars int, text string"


def generalised(line: Column) -> Column:
    """The line in lower case with each token that holds a digit or an at-sign as ``0`` and single spaces."""
    # most lines hold nothing to mask: one look for it is far cheaper than a replacement
    lower = F.lower(line)
    masked = F.when(lower.rlike("[0-9@]"), F.regexp_replace(lower, r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+", "0")).otherwise(lower)
    uneven = F.contains(masked, F.lit("  "))
    for other in "\t\r\f\x0b":
        uneven = uneven | F.contains(masked, F.lit(other))
    return F.trim(F.when(uneven, F.regexp_replace(masked, r"\s+", " ")).otherwise(masked))


def _characters(text: Column) -> Column:
    """How many characters a generalised text has besides spaces and wildcards."""
    return F.length(F.replace(F.replace(text, F.lit(" "), F.lit("")), F.lit("0"), F.lit("")))


def line_templates(docs: DataFrame) -> DataFrame:
    """Every line of every document: ``doc_id``, ``key`` of its text, ``line``, ``template``, ``chars`` and ``text``.

    ``template`` hashes the generalised line.  ``chars`` counts its characters besides
    spaces and wildcards; it is 0 for lines without letters, such as rows of figures.
    ``text`` is the generalised line if it says enough to have a field, else null.
    """
    lines = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("key"), F.posexplode(F.split("text", "\n")).alias("line", "text"))
    lines = lines.withColumn("text", generalised(F.col("text")))
    lines = lines.withColumn("chars", F.when(F.col("text").rlike(r"\p{L}"), _characters(F.col("text"))).otherwise(0))
    return lines.select("doc_id", "key", "line", F.xxhash64("text").alias("template"), "chars", F.when(F.col("chars") > EVIDENCE, F.col("text")).alias("text"))


def _leaves(text: Column) -> Column:
    """The two leaves of a line; whichever word is left out, one of them stays the same."""
    n = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1
    depth = F.least(F.lit(DEPTH), F.floor(n / 2)).cast("int")
    return F.array(*[F.xxhash64(n, F.lit(side), F.call_function("substring_index", text, F.lit(" "), depth * side)) for side in (1, -1)])


def field_templates(lines: DataFrame) -> DataFrame:
    """Templates with a field: ``template`` of a line, ``varied`` for the line without one word, and its ``chars``."""
    lines = lines.where("text is not null")
    full = lines.select(F.explode(_leaves(F.col("text"))).alias("leaf")).groupBy("leaf").count().where(F.col("count") >= FIELD_VALUES)
    full = broadcast_if_small(cut_lineage(full.select("leaf")))
    tried = lines.select("template", "chars", "text", F.explode(_leaves(F.col("text"))).alias("leaf")).join(full, "leaf", "left_semi")
    tried = cut_lineage(tried.select("template", "chars", "text").distinct())

    tokens = F.transform(F.split("text", " "), lambda t, i: F.struct(t.alias("token"), F.xxhash64(t, i).alias("hash")))
    whole = F.aggregate("tokens", F.lit(0).cast("bigint"), lambda total, t: total.bitwiseXOR(t["hash"]))
    parts = tried.select("template", "chars", tokens.alias("tokens")).withColumn("whole", whole).withColumn("n", F.size("tokens"))
    parts = parts.select("template", "chars", "whole", "n", F.posexplode("tokens").alias("place", "part")).where("part.token != '0'")
    left = F.col("chars") - _characters(F.col("part.token"))
    varied = F.xxhash64(F.col("whole").bitwiseXOR(F.col("part.hash")), "n", "place")
    parts = parts.select("template", varied.alias("varied"), left.alias("chars")).where(F.col("chars") > EVIDENCE)
    fields = cut_lineage(parts.groupBy("varied").count().where(F.col("count") >= FIELD_VALUES).select("varied"))
    return cut_lineage(parts.join(broadcast_if_small(fields), "varied", "left_semi"))


def _recurring(held: DataFrame) -> DataFrame:
    """Templates that occur in more documents than chance explains, each with its ``first`` document."""
    shared = held.distinct().groupBy("template").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"), F.first("chars").alias("chars"))
    return shared.where(F.col("chars") * (F.col("n") - 1) >= EVIDENCE).select("template", "first")


def recurring_templates(lines: DataFrame, fields: DataFrame) -> DataFrame:
    """Templates of lines that recur, as they are or with a field: ``template``, ``low`` and ``high``.

    A line may recur with a field in many places, and each of these has a first
    document.  ``low`` and ``high`` are the smallest and largest of them: only if
    both are a line's own document does the line stay.

    Fields are counted over templates, not over lines.  ``EVIDENCE`` documents
    beyond the first suffice for any field, so that many of each template decide.
    """
    held = lines.select("template", "doc_id", "chars")
    with_field = held.select("template", "doc_id").join(fields, "template", "left_semi").distinct()
    enough = top_k_per_group(with_field, ["template"], [F.col("doc_id")], EVIDENCE + 1)
    varied = fields.join(enough, "template").select(F.col("varied").alias("template"), "doc_id", (F.col("chars") - EVIDENCE).alias("chars"))
    shared = broadcast_if_small(cut_lineage(_recurring(varied).withColumnRenamed("template", "varied")))
    firsts = _recurring(held).unionByName(fields.join(shared, "varied").select("template", "first"))
    return firsts.groupBy("template").agg(F.min("first").alias("low"), F.max("first").alias("high"))


def drop_shared_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with lines of recurring templates taken out of ``text``, and ``n_dropped``.

    A template recurs if its characters, times the documents that hold it beyond the
    first, reach ``EVIDENCE``: two documents suffice for a sentence, four for
    ``Read more``.  A field takes ``EVIDENCE`` characters off.  Recurring lines stay in
    the document with the smallest doc_id.  Lines repeated within one document only
    are left alone, and so are lines without letters, such as rows of figures.

    Null texts stay null with 0 lines dropped.  Rows with a null doc_id stay as
    they are.  Rows that repeat a doc_id count as one document.  A column named
    ``n_dropped`` is replaced; any other names may occur.
    """
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "line-templates")
    line_templates(docs.where("doc_id is not null").select("doc_id", "text")).write.parquet(path)
    lines = spark.read.schema(_LINES).parquet(path)
    plain = lines.where("chars > 0").select("doc_id", "key", "line", "template", "chars")
    fields = broadcast_if_small(field_templates(lines))
    # written first, so that the join can split a template that very many lines share, or broadcast few templates
    recurring = broadcast_if_small(cut_lineage(recurring_templates(plain, fields)))
    found = plain.join(recurring, "template").where("doc_id != low or doc_id != high")
    dropped = found.groupBy("doc_id", "key").agg(F.sort_array(F.collect_set("line")).alias("lines"))
    dropped = broadcast_if_small(cut_lineage(dropped))

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "n_dropped"]).alias("row"))  # no name can clash
    same = (F.col("row.doc_id") == F.col("doc_id")) & (F.xxhash64("row.text") == F.col("key"))
    joined = rows.join(dropped, same, "left").select("row", "lines")
    joined = joined.withColumn("pieces", F.when(F.col("lines").isNotNull(), F.split("row.text", "\n")))
    joined = joined.withColumn("ends", F.concat(F.array(F.lit(-1)), "lines", F.array(F.size("pieces"))))
    # what stands between one dropped line and the next, so that time does not grow with their product
    stretches = F.transform(F.slice("ends", F.lit(2), F.size("ends")), lambda end, i: F.struct(F.get("ends", i).alias("after"), end.alias("end")))
    kept = F.flatten(F.transform(stretches, lambda s: F.slice("pieces", s["after"] + 2, s["end"] - s["after"] - 1)))
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "n_dropped"]
    return joined.select(*columns, F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).alias("n_dropped"))
