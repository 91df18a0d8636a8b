"""The named queries, each a function of ``(spark, folder)`` returning a DataFrame.

``folder`` holds the input tables as Parquet files (see
:class:`wordsift.sources.tables.Tables`).  Parameters that a team would set
per run (which corpora to compare, k, separators) are module constants with
their meaning stated beside them.  Queries that write files put them in a
fresh folder under the shared work folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsift.functions.text import DEFAULT_DELIMITERS, WHITESPACE, WHITESPACE_VT
from wordsift.operators import approx as approx_ops
from wordsift.operators import associations, bursts, word_index
from wordsift.operators import compare as compare_ops
from wordsift.operators import counting as count_ops
from wordsift.operators import profiles as profile_ops
from wordsift.operators import ranking as rank_ops
from wordsift.operators.align import diff_results_aligned as align_results
from wordsift.operators.classifier import classify_files
from wordsift.operators.passages import repeated_passages as find_passages
from wordsift.operators.spelling import spelling_variants as find_variants
from wordsift.operators.tokenize import filter_min_length as min_length_filter
from wordsift.operators.tokenize import tokenize_regex as whitespace_tokens
from wordsift.plans import pipelines as P
from wordsift.plans import runs_history
from wordsift.plans.jobs import count_words, count_words_by_pattern, rank_common_words
from wordsift.session import cut_lineage, fresh_dir
from wordsift.sources import count_tables
from wordsift.sources.corpus import corpus_file_map, corpus_lines, dedupe_lines, tagged_lines
from wordsift.sources.posts import current_posts
from wordsift.sources.stoplists import load_stopword_files as stop_files
from wordsift.sources.stoplists import load_stopwords as stop_list
from wordsift.sources.tables import Tables
from wordsift.sources import text_files
from wordsift.sources.text_files import read_numbered_lines, read_text_lines

# Corpus read by the single-corpus jobs.
SINGLE_CORPUS = "newswire"
# Corpus of the separator-aware word count.
SEPARATOR_CORPUS = "manuals"
# Corpora read together as one untagged input.
MULTI_CORPORA = ("manuals", "letters", "transcripts")
# Stop lists merged as whole-line entries.
LINE_STOP_LISTS = ("default", "phrases")
# k of the common-words job and its file output.
TOPK = 10
# k of the ranking views over common words (top-k rows, top-k score levels).
RANK_K = 20
# k of the per-corpus, per-pair and per-file rankings.
CORPUS_TOPK = 20
PAIR_TOPK = 10
TFIDF_TOPK = 5
SUGGEST_K = 50
# k of the word associations over all corpora.
COLLOCATION_K = 100
KEYWORD_K = 20
# Separators of the word count by regular expression: any white space of Java's syntax.
SEPARATOR_PATTERN = r"[\s\t\n\r\f]"


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# ---------------------------------------------------------------- scans and sinks


def scan_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of one corpus's visible files, each line once, text untouched."""
    t = _t(spark, folder)
    return corpus_lines(t.text_lines, t.corpus_files, [SINGLE_CORPUS], ["file_id", "line_no", "text"]).select(
        "line_id", "file_id", "line_no", "text"
    )


def scan_tagged_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of two corpora as one input, tagged 1 or 2."""
    t = _t(spark, folder)
    return tagged_lines(t.text_lines, t.corpus_files, P.CORPUS_A, P.CORPUS_B).select("src", "line_id", "text")


def scan_multi_path(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of several corpora as one untagged input."""
    t = _t(spark, folder)
    return corpus_lines(t.text_lines, t.corpus_files, list(MULTI_CORPORA), ["text"]).select("line_id", "text")


def load_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct words of the default stop list (entries split on whitespace)."""
    return stop_list(_t(spark, folder).stop_lines, P.STOP_LIST)


def load_stopword_files(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct whole-line entries of several stop lists, phrases included."""
    return stop_files(_t(spark, folder).stop_lines, LINE_STOP_LISTS)


def scan_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Saved count lines parsed into typed counts, invalid lines flagged."""
    return count_tables.scan_word_counts(_t(spark, folder).count_lines)


def quarantine_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid saved count lines with a reason, set aside in a quarantine table.

    The valid lines are written beside it as a parsed ``run_id, word, cnt``
    table, so later merges read only valid counts; the quarantine table is
    returned as read back.
    """
    t = _t(spark, folder)
    quarantine, _ = count_tables.split_count_lines(
        spark, t.count_lines, fresh_dir(spark, "count-lines-quarantine"), fresh_dir(spark, "count-lines-valid")
    )
    return quarantine.select("count_line_id", "run_id", "line", "reason")


def sink_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One corpus's word counts written as ``word<TAB>count`` text and read back as lines."""
    t = _t(spark, folder)
    lines = corpus_lines(t.text_lines, t.corpus_files, [SINGLE_CORPUS], ["text"])
    out = fresh_dir(spark, "word-counts")
    text_files.sink_word_counts(count_words(lines, WHITESPACE), out)
    return read_text_lines(spark, out).select(F.col("text").alias("line"))


def sink_ranked_words(spark: SparkSession, folder: str) -> DataFrame:
    """The top-k common words written as one ordered file and read back with positions."""
    t = _t(spark, folder)
    ranked = rank_ops.top_k_words(P.common_scores(t), TOPK)
    out = fresh_dir(spark, "ranked-words")
    text_files.sink_ranked_words(ranked, out)
    return read_numbered_lines(spark, out).select("pos", F.col("text").alias("line"))


def dedupe_redelivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw lines table with re-delivered copies removed, written and read back."""
    t = _t(spark, folder)
    out = fresh_dir(spark, "text-lines-deduped")
    dedupe_lines(t.text_lines).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select(
        "line_id", "file_id", "line_no", "text", "written_at", "arrived_at"
    )


# ---------------------------------------------------------------- tokens


def tokenize_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line, split on space, tab, LF, CR and form feed."""
    return P.all_tokens(_t(spark, folder), WHITESPACE, ["line_id"], with_pos=True).select("line_id", "pos", "word")


def tokenize_regex(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line, split on whitespace including vertical tab."""
    return P.all_tokens(_t(spark, folder), WHITESPACE_VT, ["line_id"], with_pos=True).select("line_id", "pos", "word")


def tokenize_delimiters(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line, split on a literal delimiter set."""
    return P.all_tokens(_t(spark, folder), DEFAULT_DELIMITERS, ["line_id"], with_pos=True).select(
        "line_id", "pos", "word"
    )


def filter_min_length(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of at least five code points, with their position among all tokens of the line."""
    tokens = P.all_tokens(_t(spark, folder), WHITESPACE_VT, ["line_id"], with_pos=True)
    return min_length_filter(tokens, P.MIN_LEN).select("line_id", "pos", "word")


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Long tokens of two tagged corpora without stop words."""
    t = _t(spark, folder)
    return P.kept_tagged_tokens(t, with_pos=True).select("src", "line_id", "pos", "word")


# ---------------------------------------------------------------- counts and scores


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each whitespace-separated word over all lines."""
    t = _t(spark, folder)
    return count_words(P.all_lines(t), WHITESPACE)


def merge_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Total count per word over the valid saved count lines of all runs."""
    v = count_tables.valid_counts(_t(spark, folder).count_lines)
    return count_ops.merge_word_counts(v)


def count_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Kept occurrences of each word in two corpora, in one pass."""
    return P.source_counts(_t(spark, folder)).select("word", "cnt_a", "cnt_b")


def common_words(spark: SparkSession, folder: str) -> DataFrame:
    """Smaller kept count of every word present in both corpora."""
    return P.common_scores(_t(spark, folder))


def common_words_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Smaller kept count of every word of either corpus, 0 when missing on one side."""
    return count_ops.common_words_outer(P.source_counts(_t(spark, folder)))


def words_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """One sorted word list per common-words score."""
    return count_ops.words_by_count(P.common_scores(_t(spark, folder)))


def count_by_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Word-by-corpus frequency table over all corpora."""
    return profile_ops.count_by_corpus(P.corpus_tokens(_t(spark, folder)))


# ---------------------------------------------------------------- rankings


def top_count_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Common words whose score is among the k highest distinct scores."""
    return rank_ops.top_count_levels(P.common_scores(_t(spark, folder)), RANK_K)


def sort_by_word(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of all lines numbered in word order."""
    t = _t(spark, folder)
    return rank_ops.sort_by_word(count_words(P.all_lines(t), WHITESPACE))


def sort_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """Common words numbered by score, then word."""
    return rank_ops.sort_by_count(P.common_scores(_t(spark, folder)))


def top_k_words(spark: SparkSession, folder: str) -> DataFrame:
    """First k common words by score, then word."""
    return rank_ops.top_k_words(P.common_scores(_t(spark, folder)), RANK_K)


def top_k_words_per_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent kept words of each corpus."""
    counts = profile_ops.count_by_corpus(P.kept_corpus_tokens(_t(spark, folder)))
    ranked = rank_ops.top_k_per_group(counts, ["corpus"], rank_ops.count_order(), CORPUS_TOPK)
    return ranked.select("corpus", "rank", "word", "cnt")


def common_words_all_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Top-k common words of every pair of corpora at once.

    Kept counts per (corpus, word) are joined to themselves on the word for
    corpus_a < corpus_b, so each word meets only the corpora that hold it:
    at most C(C-1)/2 rows per word for C corpora in the catalogue.
    """
    # The table is joined to itself: materialise it once.
    counts = cut_lineage(profile_ops.count_by_corpus(P.kept_corpus_tokens(_t(spark, folder))))
    a = counts.select(F.col("corpus").alias("corpus_a"), "word", F.col("cnt").alias("cnt_a"))
    b = counts.select(F.col("corpus").alias("corpus_b"), "word", F.col("cnt").alias("cnt_b"))
    pairs = a.join(b, "word").where(F.col("corpus_a") < F.col("corpus_b"))
    scored = pairs.select("corpus_a", "corpus_b", "word", F.least("cnt_a", "cnt_b").alias("cnt"))
    ranked = rank_ops.top_k_per_group(scored, ["corpus_a", "corpus_b"], rank_ops.count_order(), PAIR_TOPK)
    return ranked.select("corpus_a", "corpus_b", "rank", "word", "cnt")


# ---------------------------------------------------------------- jobs


def _counted_and_written(spark: SparkSession, counts: DataFrame, name: str) -> DataFrame:
    """Materialise ``counts`` once, write it as sorted text lines, and return the materialised rows.

    The rows are returned from the checkpoint rather than parsed back from
    the text, because a word may hold characters (tab, CR) that the text
    layout cannot carry unambiguously.
    """
    counts = cut_lineage(counts)
    text_files.sink_word_counts(counts, fresh_dir(spark, name), sort=True)
    return counts


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word count of one corpus written as sorted ``word<TAB>count`` lines."""
    t = _t(spark, folder)
    lines = corpus_lines(t.text_lines, t.corpus_files, [SINGLE_CORPUS], ["text"])
    return _counted_and_written(spark, count_words(lines, WHITESPACE), "word-count")


def word_count_custom_separator(spark: SparkSession, folder: str) -> DataFrame:
    """Word count of one corpus split on a literal separator set, written sorted by word."""
    t = _t(spark, folder)
    lines = corpus_lines(t.text_lines, t.corpus_files, [SEPARATOR_CORPUS], ["text"])
    return _counted_and_written(spark, count_words(lines, DEFAULT_DELIMITERS), "word-count-separator")


def word_count_regex_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word count of several corpora together, cut at a regular expression, written sorted by word."""
    t = _t(spark, folder)
    lines = corpus_lines(t.text_lines, t.corpus_files, list(MULTI_CORPORA), ["text"])
    return _counted_and_written(spark, count_words_by_pattern(lines, SEPARATOR_PATTERN), "word-count-pattern")


def _topk_job(spark: SparkSession, folder: str, utf16: bool) -> DataFrame:
    t = _t(spark, folder)
    tagged = tagged_lines(t.text_lines, t.corpus_files, P.CORPUS_A, P.CORPUS_B)
    ranked = rank_common_words(tagged.select("src", "text"), P.stopwords(t), TOPK, P.MIN_LEN, utf16)
    out = fresh_dir(spark, "topk-common-words")
    text_files.sink_ranked_words(ranked, out)
    parts = F.split(F.col("text"), "\t", 2)
    return read_text_lines(spark, out).select(
        F.element_at(parts, 1).cast("bigint").alias("cnt"), F.element_at(parts, 2).alias("word")
    )


def topk_common_words(spark: SparkSession, folder: str) -> DataFrame:
    """The common-words job: top-k shared words written as ``count<TAB>word``; rows read back."""
    return _topk_job(spark, folder, utf16=False)


def topk_common_words_utf16(spark: SparkSession, folder: str) -> DataFrame:
    """The common-words job measuring length and ordering ties in UTF-16 code units."""
    return _topk_job(spark, folder, utf16=True)


# ---------------------------------------------------------------- corpus statistics


def build_word_index(spark: SparkSession, folder: str) -> DataFrame:
    """The search index over all corpora, written in word order and read back."""
    index = word_index.index_words(P.corpus_tokens(_t(spark, folder), keep=["file_id", "line_no"]))
    path = fresh_dir(spark, "word-index")
    word_index.write_word_index(index, path)
    return word_index.read_word_index(spark, path)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbouring words that occur together far more often than chance."""
    t = _t(spark, folder)
    lines = corpus_lines(t.text_lines, t.corpus_files, None, ["text"])
    return associations.collocations(associations.neighbour_pairs(lines), COLLOCATION_K)


def corpus_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Kept words that set each corpus apart from all others."""
    counts = profile_ops.count_by_corpus(P.kept_corpus_tokens(_t(spark, folder)))
    return associations.corpus_keywords(counts, KEYWORD_K)


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Rare words one typing slip away from a much more frequent word."""
    return find_variants(count_ops.word_count(P.corpus_tokens(_t(spark, folder), keep=[])))


def bursting_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words of the posts that suddenly become frequent for some hours."""
    posts = current_posts(_t(spark, folder).post_changes).select("text", "written_at")
    return bursts.bursting_words(bursts.hourly_counts(whitespace_tokens(posts, with_pos=False)))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of eight words and more that posts repeat word for word."""
    return find_passages(current_posts(_t(spark, folder).post_changes))


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Number of files of each corpus containing each word."""
    return profile_ops.document_frequency(P.corpus_tokens(_t(spark, folder), keep=["corpus", "file_id"], copies=True))


def tfidf_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's most distinctive kept words by tf-idf."""
    kept = P.kept_corpus_tokens(_t(spark, folder), keep=["file_id"])
    return profile_ops.tfidf_top_terms(kept, TFIDF_TOPK)


def vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct and new words per corpus and month."""
    return profile_ops.vocabulary_growth(P.corpus_tokens(_t(spark, folder), keep=["corpus", "written_at"], copies=True))


def word_count_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per corpus and month of writing."""
    return profile_ops.word_count_by_month(P.corpus_tokens(_t(spark, folder), keep=["corpus", "written_at"]))


def stop_list_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each corpus's tokens that the stop list removes."""
    t = _t(spark, folder)
    return profile_ops.stop_list_coverage(P.corpus_tokens(t), P.stopwords(t), P.corpus_names(t))


def corpus_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Files, lines, blank lines, tokens, distinct words and long tokens per corpus."""
    t = _t(spark, folder)
    lines = corpus_lines(t.text_lines, t.corpus_files, None, ["text"])
    return profile_ops.corpus_profile(lines, corpus_file_map(t.corpus_files), P.corpus_names(t))


def word_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Token lengths over all lines, by occurrences and by distinct words."""
    return profile_ops.word_length_histogram(P.all_tokens(_t(spark, folder), WHITESPACE_VT, []))


def hapax_per_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Words occurring exactly once, per corpus."""
    t = _t(spark, folder)
    return profile_ops.hapax_per_corpus(P.corpus_tokens(t), P.corpus_names(t))


def suggest_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Long non-stop words spread over the most files."""
    kept = P.kept_corpus_tokens(_t(spark, folder), keep=["file_id"], copies=True)
    return profile_ops.suggest_stopwords(kept, SUGGEST_K)


def stop_list_dead_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Default stop-list words that match no token of any corpus."""
    t = _t(spark, folder)
    return profile_ops.stop_list_dead_entries(P.corpus_tokens(t, copies=True), P.stopwords(t))


def corpus_vocabulary_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Shared kept vocabulary and Jaccard index of every pair of corpora."""
    t = _t(spark, folder)
    return profile_ops.corpus_vocabulary_overlap(P.kept_corpus_tokens(t, copies=True), P.corpus_names(t))


def orphan_lines_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lines belonging to no corpus, by reason."""
    t = _t(spark, folder)
    return profile_ops.orphan_lines_audit(dedupe_lines(t.text_lines.select("line_id", "file_id")), t.corpus_files)


def late_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late arrivals and worst delay per file and day of writing."""
    t = _t(spark, folder)
    lines = dedupe_lines(t.text_lines.select("line_id", "file_id", "written_at", "arrived_at"))
    return profile_ops.late_line_report(lines)


# ---------------------------------------------------------------- sketches


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct words per corpus."""
    t = _t(spark, folder)
    est = approx_ops.approx_distinct_words(P.corpus_tokens(t, copies=True))
    return P.corpus_names(t).join(est, "corpus", "left").select(
        "corpus", F.coalesce("n_words_est", F.lit(0)).cast("bigint").alias("n_words_est")
    )


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter words of all lines with approximate counts."""
    return approx_ops.approx_top_words(P.all_tokens(_t(spark, folder), WHITESPACE_VT, []))


def approx_count_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of per-word counts per corpus."""
    t = _t(spark, folder)
    counts = profile_ops.count_by_corpus(P.corpus_tokens(t))
    pct = approx_ops.approx_count_percentiles(counts)
    # A corpus without tokens has no frequencies: its percentiles are NULL.
    return P.corpus_names(t).join(pct, "corpus", "left").select("corpus", "p50", "p90", "p99")


# ---------------------------------------------------------------- saved counts and runs


def count_table_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, invalid lines, distinct words and total per saved count table."""
    return count_tables.count_table_totals(_t(spark, folder).count_lines)


def word_count_strict_job(spark: SparkSession, folder: str) -> DataFrame:
    """Saved count tables loaded whole or not at all; a failed one names its first invalid line."""
    return count_tables.load_count_tables(_t(spark, folder).count_lines)


def latest_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Latest count per input and word, merged into a persistent table and read back."""
    t = _t(spark, folder)
    table = runs_history.LatestCountsTable(spark, fresh_dir(spark, "latest-word-counts"))
    runs = runs_history.successful_word_count_runs(t.job_runs)
    table.merge(runs_history.run_word_counts(t.count_lines, runs))
    return table.read().select("input_path", "word", "cnt", "run_id")


def diff_count_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Changed words between each input's two latest successful runs."""
    t = _t(spark, folder)
    return runs_history.diff_count_tables(t.job_runs, t.count_lines)


# ---------------------------------------------------------------- result comparison


def diff_results_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Result lines whose fields differ from the expected file."""
    return compare_ops.diff_results_fields(_t(spark, folder).result_lines)


def diff_results_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Result lines whose exact text differs from the expected file."""
    return compare_ops.diff_results_exact(_t(spark, folder).result_lines)


def diff_results_aligned(spark: SparkSession, folder: str) -> DataFrame:
    """Result lines without a counterpart in the other file, after aligning the two."""
    return align_results(_t(spark, folder).result_lines)


def grade_result_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Pass or fail verdict per checked run."""
    return compare_ops.grade_result_runs(_t(spark, folder).result_lines)


# ---------------------------------------------------------------- classification


def corpus_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus predicted for every file from its words, labelled files included for scoring."""
    t = _t(spark, folder)
    return classify_files(t.text_lines, t.corpus_files)

