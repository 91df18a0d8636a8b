"""Telling which corpus a file comes from, by multinomial naive Bayes on word counts.

Training data are the visible files of every corpus; every file that has
lines gets a prediction, unassigned files (no corpus) included.  A labelled
file is scored leave-one-out: its own words are taken out of its corpus's
counts first, so the predictions of labelled files measure held-out
accuracy without setting any file aside.

The model is a handful of aggregates: counts per (corpus, word), tokens and
files per corpus, and the vocabulary size.  Scoring never builds a dense
file-by-word matrix.  With Laplace smoothing ``alpha``,

    log P(c | f) ~ log P(c) + sum_w n_fw * log((N_cw + alpha) / (N_c + alpha * V))

which splits into a per-(file, corpus) baseline, ``n_f * log(alpha / (N_c +
alpha * V))``, plus a correction ``n_fw * (log(N_cw + alpha) - log(alpha))``
over the words the corpus actually holds.  Only that correction needs a
join on the word, and it yields one row per (file, word, corpus holding the
word), at most the number of corpora per file-word pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsift.functions.text import WHITESPACE_VT, is_hidden_path
from wordsift.operators.ranking import top_k_per_group
from wordsift.operators.tokenize import tokenize
from wordsift.session import attach_totals, broadcast_if_small, cut_lineage
from wordsift.sources.corpus import dedupe_lines


def file_word_counts(lines: DataFrame) -> DataFrame:
    """``file_id, word, n`` over the distinct lines."""
    tokens = tokenize(dedupe_lines(lines.select("line_id", "file_id", "text")), WHITESPACE_VT, keep=["file_id"], with_pos=False)
    return tokens.groupBy("file_id", "word").agg(F.count("*").alias("n"))


def file_labels(files: DataFrame) -> DataFrame:
    """``file_id, label``: the corpus of visible catalogued files, NULL otherwise."""
    return files.select(
        "file_id",
        F.when(~is_hidden_path("path"), F.col("corpus")).alias("label"),
    )


def classify_files(lines: DataFrame, files: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Predicted corpus per file with lines: ``file_id, corpus, predicted, log_score, correct``.

    ``corpus`` is the catalogue label (NULL for unassigned, hidden or unknown
    files); ``correct`` compares it with the leave-one-out prediction.
    """
    labels = broadcast_if_small(file_labels(files))
    # File-word counts feed the model and the scoring: materialise them once.
    counts = cut_lineage(file_word_counts(lines))
    fw = counts.join(labels, "file_id", "left")
    labelled = fw.where(F.col("label").isNotNull())

    # Model aggregates (label is joined after summing, so every aggregate
    # buffer is numeric and hash-aggregated).
    cw = labelled.groupBy(F.col("label").alias("c"), "word").agg(F.sum("n").alias("n_cw"))
    per_file = (
        counts.groupBy("file_id").agg(F.sum("n").alias("n_f")).join(labels, "file_id", "left")
    )
    classes = (
        per_file.where(F.col("label").isNotNull())
        .groupBy(F.col("label").alias("c"))
        .agg(F.sum("n_f").alias("n_c"), F.count("*").alias("d_c"))
    )
    vocab = labelled.select("word").distinct().agg(F.count("*").alias("v"))
    n_docs = per_file.where(F.col("label").isNotNull()).agg(F.count("*").alias("d"))

    # Baseline per (file, class): prior and the smoothing mass of every token.
    # Every file meets every class; the class table has one row per corpus.
    key = "_class_key"
    base = per_file.withColumn(key, F.lit(0)).join(broadcast_if_small(classes.withColumn(key, F.lit(0))), key).drop(key)
    base = attach_totals(attach_totals(base, vocab), n_docs)
    own = F.col("label") == F.col("c")
    n_c = F.when(own, F.col("n_c") - F.col("n_f")).otherwise(F.col("n_c"))
    d_c = F.when(own, F.col("d_c") - 1).otherwise(F.col("d_c"))
    d = F.when(F.col("label").isNotNull(), F.col("d") - 1).otherwise(F.col("d"))
    prior = F.log(F.greatest(d_c, F.lit(0)) + alpha) - F.log(d + alpha)
    smoothing = F.col("n_f") * (F.log(F.lit(alpha)) - F.log(n_c + alpha * F.col("v")))
    base = base.select("file_id", "label", "c", (prior + smoothing).alias("_base"))

    # Correction over the words each class holds (leave-one-out for the file's own class).
    # The model is written first, so that adaptive execution can split the rows of a word found in most files.
    corr = fw.join(broadcast_if_small(cut_lineage(cw)), "word").select(
        "file_id",
        "c",
        (
            F.col("n")
            * (
                F.log(F.when(F.col("label") == F.col("c"), F.col("n_cw") - F.col("n")).otherwise(F.col("n_cw")) + alpha)
                - F.log(F.lit(alpha))
            )
        ).alias("_corr"),
    )
    corr = corr.groupBy("file_id", "c").agg(F.sum("_corr").alias("_corr"))

    scored = base.join(corr, ["file_id", "c"], "left").select(
        "file_id", "label", "c", (F.col("_base") + F.coalesce("_corr", F.lit(0.0))).alias("log_score")
    )
    best = top_k_per_group(scored, ["file_id"], [F.col("log_score").desc(), F.col("c").asc()], 1)
    return best.select(
        "file_id",
        F.col("label").alias("corpus"),
        F.col("c").alias("predicted"),
        "log_score",
        F.when(F.col("label").isNotNull(), F.col("label") == F.col("c")).alias("correct"),
    )
