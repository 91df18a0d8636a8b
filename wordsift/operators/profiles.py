"""Corpus statistics built from tokens: frequencies, spread, growth, richness.

Inputs are token tables with a ``corpus`` column (and ``file_id``,
``line_id``, ``written_at`` where a statistic needs them).  Every statistic
is a chain of aggregates that Spark combines map-side; distinct counts are
taken by first grouping on the full key, never with a collected set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordsift.functions.text import WHITESPACE_VT, code_points, is_hidden_path, split_tokens
from wordsift.operators.ranking import top_k_per_group
from wordsift.session import attach_totals, broadcast_if_small, cut_lineage


def count_by_corpus(tokens: DataFrame) -> DataFrame:
    """Word-by-corpus frequency table: ``corpus, word, cnt``."""
    return tokens.groupBy("corpus", "word").agg(F.count("*").alias("cnt"))


def document_frequency(tokens: DataFrame) -> DataFrame:
    """Files of each corpus in which every word appears: ``corpus, word, n_files``."""
    pairs = tokens.select("corpus", "word", "file_id").distinct()
    return pairs.groupBy("corpus", "word").agg(F.count("*").alias("n_files"))


def tfidf_top_terms(kept_tokens: DataFrame, k: int = 5) -> DataFrame:
    """Each file's ``k`` most distinctive words by tf x ln(N / df): ``file_id, rank, word, score``.

    tf is a word's kept occurrences in the file, df the number of files
    holding it and N the number of files with any kept token.  N is a single
    aggregate value, joined as a one-row table.
    """
    # tf feeds three aggregates; materialising it once keeps the tokens from
    # being scanned, de-duplicated and split three times.
    tf = cut_lineage(kept_tokens.groupBy("file_id", "word").agg(F.count("*").alias("tf")))
    # Materialised and then joined by its own shuffle, so that adaptive execution
    # can split the rows of a word found in most files.
    df = broadcast_if_small(cut_lineage(tf.groupBy("word").agg(F.count("*").alias("df"))))
    n_files = tf.select("file_id").distinct().agg(F.count("*").alias("n"))
    scored = attach_totals(tf.join(df, "word"), n_files).select(
        "file_id", "word", (F.col("tf") * F.log(F.col("n") / F.col("df"))).alias("score")
    )
    ranked = top_k_per_group(scored, ["file_id"], [F.col("score").desc(), F.col("word").asc()], k)
    return ranked.select("file_id", "rank", "word", "score")


def _month(ts: str = "written_at"):
    return F.trunc(F.col(ts), "month")


def word_count_by_month(tokens: DataFrame) -> DataFrame:
    """``corpus, month, word, cnt``; tokens of lines without a writing time are ignored."""
    t = tokens.where(F.col("written_at").isNotNull())
    return t.groupBy("corpus", _month().alias("month"), "word").agg(F.count("*").alias("cnt"))


def vocabulary_growth(tokens: DataFrame) -> DataFrame:
    """Per corpus and month: distinct words, and words first seen in the corpus that month.

    One grouping by (corpus, month, word) gives the distinct words of each
    month; a window over (corpus, word), which holds at most one row per
    month, marks each word's first month; one small aggregate counts both.
    """
    t = tokens.where(F.col("written_at").isNotNull())
    cmw = t.groupBy("corpus", _month().alias("month"), "word").agg(F.lit(1).alias("_one"))
    first = F.min("month").over(Window.partitionBy("corpus", "word"))
    marked = cmw.select("corpus", "month", (F.col("month") == first).alias("_new"))
    return marked.groupBy("corpus", "month").agg(
        F.count("*").alias("distinct_words"), F.count_if("_new").alias("new_words")
    )


def stop_list_coverage(tokens: DataFrame, stopwords: DataFrame, corpora: DataFrame) -> DataFrame:
    """Per corpus: tokens, tokens equal to a stop word (any length), and their share.

    ``corpora`` lists every corpus (one ``corpus`` column) so that a corpus
    without tokens still gets a row.
    """
    stop = broadcast_if_small(stopwords.select(F.col("word").alias("_stop"), F.lit(True).alias("_is_stop")).distinct())
    flagged = tokens.join(stop, tokens["word"] == stop["_stop"], "left")
    agg = flagged.groupBy("corpus").agg(
        F.count("*").alias("n_tokens"), F.count_if(F.col("_is_stop").isNotNull()).alias("n_stop")
    )
    out = corpora.join(agg, "corpus", "left")
    n_tok = F.coalesce("n_tokens", F.lit(0)).cast("bigint")
    n_stop = F.coalesce("n_stop", F.lit(0)).cast("bigint")
    share = F.when(n_tok > 0, n_stop / n_tok)
    return out.select("corpus", n_tok.alias("n_tokens"), n_stop.alias("n_stop"), share.alias("share"))


def word_length_histogram(tokens: DataFrame) -> DataFrame:
    """Per token length in code points: occurrences and distinct words."""
    per_word = tokens.groupBy("word").agg(F.count("*").alias("n"))
    return per_word.groupBy(code_points("word").cast("int").alias("len")).agg(
        F.sum("n").cast("bigint").alias("n_tokens"), F.count("*").alias("n_words")
    )


def hapax_per_corpus(tokens: DataFrame, corpora: DataFrame) -> DataFrame:
    """Per corpus: distinct words, words occurring exactly once, and their share."""
    counts = count_by_corpus(tokens)
    agg = counts.groupBy("corpus").agg(
        F.count("*").alias("n_words"), F.count_if(F.col("cnt") == 1).alias("n_hapax")
    )
    out = corpora.join(agg, "corpus", "left")
    n_words = F.coalesce("n_words", F.lit(0)).cast("bigint")
    n_hapax = F.coalesce("n_hapax", F.lit(0)).cast("bigint")
    return out.select(
        "corpus", n_words.alias("n_words"), n_hapax.alias("n_hapax"), F.when(n_words > 0, n_hapax / n_words).alias("share")
    )


def corpus_profile(
    lines: DataFrame, files: DataFrame, corpora: DataFrame, separators: str = WHITESPACE_VT
) -> DataFrame:
    """Per corpus: files, lines, blank lines, tokens, distinct words and long tokens.

    ``lines`` are the distinct lines of all corpora (``corpus, text``),
    ``files`` the visible files (``corpus, file_id``), lines or not, and
    ``corpora`` every corpus name, so that a corpus whose files are all
    hidden still gets a row of zeros.  One
    pass: ``posexplode_outer`` keeps a line without tokens as one row with a
    NULL word, so a first aggregate by (corpus, word) carries the line counts
    along with the token counts, and a second, tiny one by corpus finishes.
    """
    arr = F.filter(split_tokens("text", separators), lambda w: w != F.lit(""))
    toks = lines.select("corpus", F.posexplode_outer(arr).alias("pos", "word"))
    per_word = toks.groupBy("corpus", "word").agg(
        F.count("word").alias("_t"),
        F.count_if(code_points("word") >= 5).alias("_l"),
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("_lines"),
        F.count_if(F.col("pos").isNull()).alias("_blank"),
    )
    stats = per_word.groupBy("corpus").agg(
        F.sum("_lines").alias("n_lines"),
        F.sum("_blank").alias("n_blank"),
        F.sum("_t").alias("n_tokens"),
        F.count("word").alias("n_words"),
        F.sum("_l").alias("n_long"),
    )
    n_files = files.groupBy("corpus").agg(F.count("*").alias("n_files"))
    out = corpora.select("corpus").join(n_files, "corpus", "left").join(stats, "corpus", "left")

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return out.select("corpus", z("n_files"), z("n_lines"), z("n_blank"), z("n_tokens"), z("n_words"), z("n_long"))


def suggest_stopwords(candidates: DataFrame, k: int = 50) -> DataFrame:
    """Long non-stop words spread over the most files: ``rank, word, n_files``.

    ``candidates`` are kept tokens with ``file_id``.  The ranking is a global
    top-k over one row per word.
    """
    spread = candidates.select("word", "file_id").distinct().groupBy("word").agg(F.count("*").alias("n_files"))
    top = spread.orderBy(F.col("n_files").desc(), F.col("word").asc()).limit(max(int(k), 0))
    w = Window.orderBy(F.col("n_files").desc(), F.col("word").asc())
    # The window runs over at most k rows left by the limit.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n_files")


def orphan_lines_audit(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines that belong to no corpus, by reason: ``reason, n_lines, n_files``.

    Reasons, first that applies: ``unknown_file`` (no catalogue row),
    ``no_corpus`` (the file has no corpus), ``hidden_file`` (marker, checksum
    or temporary file).
    """
    cat = broadcast_if_small(
        files.select("file_id", F.col("corpus").alias("_corpus"), is_hidden_path("path").alias("_hidden"), F.lit(True).alias("_known"))
    )
    j = lines.select("line_id", "file_id").join(cat, "file_id", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_file"))
        .when(F.col("_corpus").isNull(), F.lit("no_corpus"))
        .when(F.col("_hidden"), F.lit("hidden_file"))
    )
    r = j.withColumn("reason", reason).where(F.col("reason").isNotNull())
    per_file = r.groupBy("reason", "file_id").agg(F.count("*").alias("_n"))
    return per_file.groupBy("reason").agg(
        F.sum("_n").cast("bigint").alias("n_lines"), F.count("*").alias("n_files")
    )


def late_line_report(lines: DataFrame, late_after_seconds: int = 7200) -> DataFrame:
    """Per file and day of writing: lines, late lines and the worst delay in whole seconds."""
    t = lines.where(F.col("written_at").isNotNull())
    micros = F.expr("timestampdiff(MICROSECOND, written_at, arrived_at)")
    lag = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    t = t.select("file_id", F.to_date("written_at").alias("day"), lag.alias("_lag"))
    return t.groupBy("file_id", "day").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("_lag") > late_after_seconds).alias("n_late"),
        F.max("_lag").alias("max_lag_seconds"),
    )



def stop_list_dead_entries(tokens: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Stop words that match no token at all: ``word``, candidates for pruning the list.

    The stop list is the small side throughout: tokens are semi-joined to it
    (broadcast after a size check), so only matched stop words are shuffled.
    """
    stop = stopwords.select("word").distinct()
    matched = tokens.select("word").join(broadcast_if_small(stop), "word", "left_semi").distinct()
    return stop.join(matched, "word", "left_anti")


def corpus_vocabulary_overlap(kept_tokens: DataFrame, corpora: DataFrame) -> DataFrame:
    """Per pair of corpora: distinct kept words of each, words shared, and their Jaccard index.

    Columns ``corpus_a, corpus_b, n_a, n_b, shared, jaccard`` for every pair
    ``corpus_a < corpus_b`` of ``corpora``; ``jaccard`` is NULL when neither
    corpus has a word.  The word join gives at most C(C-1)/2 rows per word for
    C corpora.
    """
    cw = cut_lineage(kept_tokens.select("corpus", "word").distinct())
    sizes = cw.groupBy("corpus").agg(F.count("*").alias("n"))
    a = cw.select(F.col("corpus").alias("corpus_a"), "word")
    b = cw.select(F.col("corpus").alias("corpus_b"), "word")
    shared = (
        a.join(b, "word").where(F.col("corpus_a") < F.col("corpus_b")).groupBy("corpus_a", "corpus_b").count()
    )
    names = broadcast_if_small(corpora.select("corpus").distinct(), 10_000)
    key = "_pair_key"
    pairs = (
        names.select(F.col("corpus").alias("corpus_a"), F.lit(0).alias(key))
        .join(names.select(F.col("corpus").alias("corpus_b"), F.lit(0).alias(key)), key)
        .where(F.col("corpus_a") < F.col("corpus_b"))
        .drop(key)
    )
    sa = sizes.select(F.col("corpus").alias("corpus_a"), F.col("n").alias("n_a"))
    sb = sizes.select(F.col("corpus").alias("corpus_b"), F.col("n").alias("n_b"))
    out = pairs.join(sa, "corpus_a", "left").join(sb, "corpus_b", "left").join(shared, ["corpus_a", "corpus_b"], "left")
    n_a = F.coalesce("n_a", F.lit(0)).cast("bigint")
    n_b = F.coalesce("n_b", F.lit(0)).cast("bigint")
    common = F.coalesce("count", F.lit(0)).cast("bigint")
    union = n_a + n_b - common
    return out.select(
        "corpus_a", "corpus_b", n_a.alias("n_a"), n_b.alias("n_b"), common.alias("shared"),
        F.when(union > 0, common / union).alias("jaccard"),
    )
