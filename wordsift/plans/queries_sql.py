"""Reference SQL for the named queries, for checking them on a SQL engine.

Each constant is a standalone DuckDB query over the input tables registered
as views under their names.  It states what the query of the same name in
:mod:`wordsift.plans.queries` returns, written the plain way (one pass, no
attention to scale), so tests can compare the two on small tables.  Queries
whose result is approximate, or that go through streams, have no SQL here.
"""

from __future__ import annotations

# Token patterns: maximal runs outside the separator set.
_TOK_VT = r"[^ \t\n\r\f\x0B]+"  # common-words tokenizer (splits on vertical tab too)
_TOK_WS = r"[^ \t\n\r\f]+"  # word-count tokenizer
_TOK_DELIM = r"[^ \n.,:]+"  # literal separator set {space, LF, '.', ',', ':'}

_LINES = "lines AS (SELECT DISTINCT line_id, file_id, line_no, text, written_at, arrived_at FROM text_lines)"
_FILES = (
    "files AS (SELECT file_id, corpus FROM corpus_files "
    r"WHERE corpus IS NOT NULL AND NOT regexp_matches(path, '(^|/)[_.][^/]*$'))"
)
_CLINES = "clines AS (SELECT l.*, f.corpus FROM lines l JOIN files f USING (file_id))"
_STOP = (
    "stop AS (SELECT DISTINCT unnest(regexp_extract_all(entry, '" + _TOK_VT + "')) AS word "
    "FROM stop_lines WHERE list_name = 'default')"
)
_CTOKENS = (
    "ctokens AS (SELECT corpus, file_id, line_id, written_at, "
    "unnest(regexp_extract_all(text, '" + _TOK_VT + "')) AS word FROM clines)"
)
_KEPT_C = (
    "kept_c AS (SELECT * FROM ctokens t WHERE length(word) >= 5 "
    "AND NOT EXISTS (SELECT 1 FROM stop s WHERE s.word = t.word))"
)
_TAGGED = (
    "tagged AS (SELECT CASE WHEN corpus = 'newswire' THEN 1 ELSE 2 END AS src, line_id, text "
    "FROM clines WHERE corpus IN ('newswire', 'forum'))"
)
_TTOKENS = (
    "ttokens AS (SELECT src, line_id, unnest(regexp_extract_all(text, '" + _TOK_VT + "')) AS word, "
    "generate_subscripts(regexp_extract_all(text, '" + _TOK_VT + "'), 1) AS pos FROM tagged)"
)
_KEPT = (
    "kept AS (SELECT * FROM ttokens t WHERE length(word) >= 5 "
    "AND NOT EXISTS (SELECT 1 FROM stop s WHERE s.word = t.word))"
)
_PER_SOURCE = (
    "per_source AS (SELECT word, count(*) FILTER (WHERE src = 1) AS cnt_a, "
    "count(*) FILTER (WHERE src <> 1) AS cnt_b FROM kept GROUP BY word)"
)
_COMMON = "common AS (SELECT word, least(cnt_a, cnt_b) AS cnt FROM per_source WHERE cnt_a > 0 AND cnt_b > 0)"
_COMMON_CHAIN = ", ".join([_LINES, _FILES, _CLINES, _STOP, _TAGGED, _TTOKENS, _KEPT, _PER_SOURCE, _COMMON])
_CORPUS_CHAIN = ", ".join([_LINES, _FILES, _CLINES, _CTOKENS])
_KEPT_CORPUS_CHAIN = ", ".join([_LINES, _FILES, _CLINES, _CTOKENS, _STOP, _KEPT_C])


def _all_tokens(pattern: str) -> str:
    return (
        f"{_LINES}, toks AS (SELECT line_id, unnest(regexp_extract_all(text, '{pattern}')) AS word, "
        f"generate_subscripts(regexp_extract_all(text, '{pattern}'), 1) AS pos FROM lines)"
    )


def _single_corpus_counts(corpus: str, pattern: str) -> str:
    return (
        f"WITH {_LINES}, {_FILES}, {_CLINES}, "
        f"t AS (SELECT unnest(regexp_extract_all(text, '{pattern}')) AS word FROM clines WHERE corpus = '{corpus}') "
        "SELECT word, count(*) AS cnt FROM t GROUP BY word"
    )


# Saved count lines: fields split on runs of space, tab, form feed, vertical tab,
# trailing empty fields dropped; valid when a non-empty word and a 64-bit count.
_COUNT_FIELDS = (
    "cl AS (SELECT DISTINCT count_line_id, run_id, part_file, line FROM count_lines), "
    r"sp AS (SELECT *, regexp_split_to_array(line, '[ \t\f\x0B]+') AS raw FROM cl), "
    "tr AS (SELECT *, CASE WHEN raw IS NULL THEN NULL "
    "WHEN len(raw) > 0 AND raw[len(raw)] = '' THEN raw[1:len(raw) - 1] ELSE raw END AS f1 FROM sp), "
    "fl AS (SELECT *, CASE WHEN f1 IS NOT NULL AND len(f1) = 1 AND f1[1] = '' THEN []::VARCHAR[] ELSE f1 END AS fields FROM tr), "
    "parsed AS (SELECT count_line_id, run_id, line, fields, "
    "coalesce(len(fields) >= 2 AND fields[1] <> '' AND regexp_full_match(fields[2], '[+-]?[0-9]+') "
    "AND TRY_CAST(fields[2] AS BIGINT) IS NOT NULL, false) AS valid FROM fl), "
    "counted AS (SELECT count_line_id, run_id, line, valid, "
    "CASE WHEN valid THEN fields[1] END AS word, CASE WHEN valid THEN CAST(fields[2] AS BIGINT) END AS cnt FROM parsed)"
)

_RUNS = (
    "runs AS (SELECT DISTINCT ON (run_id) run_id, argv[1] AS input_path, submitted_at FROM job_runs "
    "WHERE job = 'word_count' AND upper(status) = 'SUCCEEDED'), "
    "run_counts AS (SELECT c.run_id, r.input_path, r.submitted_at, c.word, CAST(sum(c.cnt) AS BIGINT) AS cnt "
    "FROM counted c JOIN runs r USING (run_id) WHERE c.valid GROUP BY ALL)"
)

_RESULT_KEPT = (
    "rl AS (SELECT DISTINCT result_line_id, run_id, side, line_no, line FROM result_lines), "
    r"kept AS (SELECT * FROM rl WHERE line IS NOT NULL AND NOT regexp_full_match(line, '[ \t\n\r\f\x0B]*')), "
    "num AS (SELECT *, row_number() OVER (PARTITION BY run_id, side ORDER BY line_no, result_line_id) AS pos, "
    "regexp_extract_all(line, '" + _TOK_VT + "') AS fields FROM kept), "
    "e AS (SELECT run_id, pos, line, fields FROM num WHERE side = 'expected'), "
    "a AS (SELECT run_id, pos, line, fields FROM num WHERE side = 'actual'), "
    "paired AS (SELECT coalesce(e.run_id, a.run_id) AS run_id, coalesce(e.pos, a.pos) AS pos, "
    "e.line AS expected, a.line AS actual, e.fields AS fe, a.fields AS fa "
    "FROM e FULL JOIN a ON e.run_id = a.run_id AND e.pos = a.pos)"
)

SCAN_TEXT_LINES = f"WITH {_LINES}, {_FILES}, {_CLINES} SELECT line_id, file_id, line_no, text FROM clines WHERE corpus = 'newswire'"
SCAN_TAGGED_INPUTS = f"WITH {_LINES}, {_FILES}, {_CLINES}, {_TAGGED} SELECT src, line_id, text FROM tagged"
SCAN_MULTI_PATH = (
    f"WITH {_LINES}, {_FILES}, {_CLINES} SELECT line_id, text FROM clines "
    "WHERE corpus IN ('manuals', 'letters', 'transcripts')"
)
LOAD_STOPWORDS = f"WITH {_STOP} SELECT word FROM stop"
LOAD_STOPWORD_FILES = (
    "SELECT DISTINCT regexp_replace(entry, '\\r$', '') AS word FROM stop_lines "
    "WHERE list_name IN ('default', 'phrases') AND regexp_replace(entry, '\\r$', '') <> ''"
)
SCAN_WORD_COUNTS = f"WITH {_COUNT_FIELDS} SELECT count_line_id, run_id, word, cnt, valid FROM counted"
QUARANTINE_COUNT_LINES = (
    f"WITH {_COUNT_FIELDS} SELECT p.count_line_id, p.run_id, p.line, CASE "
    r"WHEN p.line IS NULL OR regexp_full_match(p.line, '[ \t\f\x0B]*') THEN 'blank' "
    "WHEN len(p.fields) < 2 OR p.fields[1] = '' THEN 'missing_count' ELSE 'bad_count' END AS reason "
    "FROM parsed p WHERE NOT p.valid"
)
SINK_WORD_COUNTS = (
    f"WITH c AS ({_single_corpus_counts('newswire', _TOK_WS)}) "
    "SELECT word || chr(9) || CAST(cnt AS VARCHAR) AS line FROM c"
)
TOP_K_COMMON = f"WITH {_COMMON_CHAIN} SELECT cnt, word FROM common ORDER BY cnt DESC, word LIMIT 10"
SINK_RANKED_WORDS = (
    f"WITH {_COMMON_CHAIN}, top AS (SELECT cnt, word FROM common ORDER BY cnt DESC, word LIMIT 10) "
    "SELECT row_number() OVER (ORDER BY cnt DESC, word) AS pos, CAST(cnt AS VARCHAR) || chr(9) || word AS line FROM top"
)
DEDUPE_REDELIVERED_LINES = f"WITH {_LINES} SELECT * FROM lines"

TOKENIZE_WHITESPACE = f"WITH {_all_tokens(_TOK_WS)} SELECT line_id, CAST(pos AS INTEGER) AS pos, word FROM toks"
TOKENIZE_REGEX = f"WITH {_all_tokens(_TOK_VT)} SELECT line_id, CAST(pos AS INTEGER) AS pos, word FROM toks"
TOKENIZE_DELIMITERS = f"WITH {_all_tokens(_TOK_DELIM)} SELECT line_id, CAST(pos AS INTEGER) AS pos, word FROM toks"
FILTER_MIN_LENGTH = (
    f"WITH {_all_tokens(_TOK_VT)} SELECT line_id, CAST(pos AS INTEGER) AS pos, word FROM toks WHERE length(word) >= 5"
)
REMOVE_STOPWORDS = (
    f"WITH {_LINES}, {_FILES}, {_CLINES}, {_STOP}, {_TAGGED}, {_TTOKENS}, {_KEPT} "
    "SELECT CAST(src AS INTEGER) AS src, line_id, CAST(pos AS INTEGER) AS pos, word FROM kept"
)

WORD_COUNT = f"WITH {_all_tokens(_TOK_WS)} SELECT word, count(*) AS cnt FROM toks GROUP BY word"
MERGE_WORD_COUNTS = f"WITH {_COUNT_FIELDS} SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt FROM counted WHERE valid GROUP BY word"
COUNT_BY_SOURCE = f"WITH {_COMMON_CHAIN} SELECT word, cnt_a, cnt_b FROM per_source"
COMMON_WORDS = f"WITH {_COMMON_CHAIN} SELECT word, cnt FROM common"
COMMON_WORDS_OUTER = f"WITH {_COMMON_CHAIN} SELECT word, least(cnt_a, cnt_b) AS cnt FROM per_source"
WORDS_BY_COUNT = f"WITH {_COMMON_CHAIN} SELECT cnt, list(word ORDER BY word) AS words FROM common GROUP BY cnt"
COUNT_BY_CORPUS = f"WITH {_CORPUS_CHAIN} SELECT corpus, word, count(*) AS cnt FROM ctokens GROUP BY corpus, word"

TOP_COUNT_LEVELS = (
    f"WITH {_COMMON_CHAIN} SELECT word, cnt FROM common QUALIFY dense_rank() OVER (ORDER BY cnt DESC) <= 20"
)
SORT_BY_WORD = (
    f"WITH {_all_tokens(_TOK_WS)}, c AS (SELECT word, count(*) AS cnt FROM toks GROUP BY word) "
    "SELECT row_number() OVER (ORDER BY word) AS pos, word, cnt FROM c"
)
SORT_BY_COUNT = f"WITH {_COMMON_CHAIN} SELECT row_number() OVER (ORDER BY cnt DESC, word) AS pos, word, cnt FROM common"
TOP_K_WORDS = f"WITH {_COMMON_CHAIN} SELECT cnt, word FROM common ORDER BY cnt DESC, word LIMIT 20"
TOP_K_WORDS_PER_CORPUS = (
    f"WITH {_KEPT_CORPUS_CHAIN}, c AS (SELECT corpus, word, count(*) AS cnt FROM kept_c GROUP BY corpus, word), "
    "r AS (SELECT corpus, CAST(row_number() OVER (PARTITION BY corpus ORDER BY cnt DESC, word) AS INTEGER) AS rank, "
    "word, cnt FROM c) SELECT * FROM r WHERE rank <= 20"
)
COMMON_WORDS_ALL_PAIRS = (
    f"WITH {_KEPT_CORPUS_CHAIN}, c AS (SELECT corpus, word, count(*) AS cnt FROM kept_c GROUP BY corpus, word), "
    "p AS (SELECT a.corpus AS corpus_a, b.corpus AS corpus_b, a.word, least(a.cnt, b.cnt) AS cnt "
    "FROM c a JOIN c b ON a.word = b.word AND a.corpus < b.corpus), "
    "r AS (SELECT corpus_a, corpus_b, CAST(row_number() OVER (PARTITION BY corpus_a, corpus_b ORDER BY cnt DESC, word) "
    "AS INTEGER) AS rank, word, cnt FROM p) SELECT * FROM r WHERE rank <= 10"
)

WORD_COUNT_JOB = _single_corpus_counts("newswire", _TOK_WS)
WORD_COUNT_CUSTOM_SEPARATOR = _single_corpus_counts("manuals", _TOK_DELIM)
TOPK_COMMON_WORDS = TOP_K_COMMON

DOCUMENT_FREQUENCY = (
    f"WITH {_CORPUS_CHAIN} SELECT corpus, word, count(DISTINCT file_id) AS n_files FROM ctokens GROUP BY corpus, word"
)
TFIDF_TOP_TERMS = (
    f"WITH {_KEPT_CORPUS_CHAIN}, tf AS (SELECT file_id, word, count(*) AS tf FROM kept_c GROUP BY file_id, word), "
    "df AS (SELECT word, count(*) AS df FROM tf GROUP BY word), n AS (SELECT count(DISTINCT file_id) AS n FROM tf), "
    "s AS (SELECT file_id, word, tf * ln(n / df) AS score FROM tf JOIN df USING (word), n), "
    "r AS (SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY score DESC, word) AS INTEGER) AS rank, "
    "word, score FROM s) SELECT * FROM r WHERE rank <= 5"
)
VOCABULARY_GROWTH = (
    f"WITH {_CORPUS_CHAIN}, t AS (SELECT corpus, word, CAST(date_trunc('month', written_at) AS DATE) AS month "
    "FROM ctokens WHERE written_at IS NOT NULL), "
    "d AS (SELECT corpus, month, count(DISTINCT word) AS distinct_words FROM t GROUP BY ALL), "
    "f AS (SELECT corpus, word, min(month) AS month FROM t GROUP BY ALL), "
    "n AS (SELECT corpus, month, count(*) AS new_words FROM f GROUP BY ALL) "
    "SELECT d.corpus, d.month, d.distinct_words, coalesce(n.new_words, 0) AS new_words "
    "FROM d LEFT JOIN n USING (corpus, month)"
)
WORD_COUNT_BY_MONTH = (
    f"WITH {_CORPUS_CHAIN} SELECT corpus, CAST(date_trunc('month', written_at) AS DATE) AS month, word, "
    "count(*) AS cnt FROM ctokens WHERE written_at IS NOT NULL GROUP BY ALL"
)
STOP_LIST_COVERAGE = (
    f"WITH {_CORPUS_CHAIN}, {_STOP}, names AS (SELECT DISTINCT corpus FROM corpus_files WHERE corpus IS NOT NULL), "
    "a AS (SELECT corpus, count(*) AS n_tokens, count(*) FILTER (WHERE word IN (SELECT word FROM stop)) AS n_stop "
    "FROM ctokens GROUP BY corpus) "
    "SELECT corpus, coalesce(n_tokens, 0) AS n_tokens, coalesce(n_stop, 0) AS n_stop, "
    "CASE WHEN coalesce(n_tokens, 0) > 0 THEN n_stop / n_tokens END AS share FROM names LEFT JOIN a USING (corpus)"
)
CORPUS_PROFILE = (
    f"WITH {_CORPUS_CHAIN}, names AS (SELECT DISTINCT corpus FROM corpus_files WHERE corpus IS NOT NULL), "
    "fc AS (SELECT n.corpus, count(f.file_id) AS n_files FROM names n LEFT JOIN files f USING (corpus) GROUP BY n.corpus), "
    "lt AS (SELECT l.corpus, l.line_id, count(t.word) AS nt, count(t.word) FILTER (WHERE length(t.word) >= 5) AS nl "
    "FROM clines l LEFT JOIN ctokens t USING (line_id) GROUP BY ALL), "
    "ls AS (SELECT corpus, count(*) AS n_lines, count(*) FILTER (WHERE nt = 0) AS n_blank, sum(nt) AS n_tokens, "
    "sum(nl) AS n_long FROM lt GROUP BY corpus), "
    "w AS (SELECT corpus, count(DISTINCT word) AS n_words FROM ctokens GROUP BY corpus) "
    "SELECT corpus, n_files, coalesce(n_lines, 0) AS n_lines, coalesce(n_blank, 0) AS n_blank, "
    "CAST(coalesce(n_tokens, 0) AS BIGINT) AS n_tokens, coalesce(n_words, 0) AS n_words, "
    "CAST(coalesce(n_long, 0) AS BIGINT) AS n_long FROM fc LEFT JOIN ls USING (corpus) LEFT JOIN w USING (corpus)"
)
WORD_LENGTH_HISTOGRAM = (
    f"WITH {_all_tokens(_TOK_VT)} SELECT CAST(length(word) AS INTEGER) AS len, count(*) AS n_tokens, "
    "count(DISTINCT word) AS n_words FROM toks GROUP BY 1"
)
HAPAX_PER_CORPUS = (
    f"WITH {_CORPUS_CHAIN}, names AS (SELECT DISTINCT corpus FROM corpus_files WHERE corpus IS NOT NULL), "
    "c AS (SELECT corpus, word, count(*) AS cnt FROM ctokens GROUP BY ALL), "
    "a AS (SELECT corpus, count(*) AS n_words, count(*) FILTER (WHERE cnt = 1) AS n_hapax FROM c GROUP BY corpus) "
    "SELECT corpus, coalesce(n_words, 0) AS n_words, coalesce(n_hapax, 0) AS n_hapax, "
    "CASE WHEN coalesce(n_words, 0) > 0 THEN n_hapax / n_words END AS share FROM names LEFT JOIN a USING (corpus)"
)
SUGGEST_STOPWORDS = (
    f"WITH {_KEPT_CORPUS_CHAIN}, s AS (SELECT word, count(DISTINCT file_id) AS n_files FROM kept_c GROUP BY word) "
    "SELECT CAST(row_number() OVER (ORDER BY n_files DESC, word) AS INTEGER) AS rank, word, n_files "
    "FROM s ORDER BY n_files DESC, word LIMIT 50"
)
STOP_LIST_DEAD_ENTRIES = (
    f"WITH {_CORPUS_CHAIN}, {_STOP} SELECT word FROM stop s "
    "WHERE NOT EXISTS (SELECT 1 FROM ctokens t WHERE t.word = s.word)"
)
CORPUS_VOCABULARY_OVERLAP = (
    f"WITH {_KEPT_CORPUS_CHAIN}, names AS (SELECT DISTINCT corpus FROM corpus_files WHERE corpus IS NOT NULL), "
    "cw AS (SELECT DISTINCT corpus, word FROM kept_c), n AS (SELECT corpus, count(*) AS n FROM cw GROUP BY corpus), "
    "sh AS (SELECT a.corpus AS corpus_a, b.corpus AS corpus_b, count(*) AS shared FROM cw a JOIN cw b "
    "ON a.word = b.word AND a.corpus < b.corpus GROUP BY ALL), "
    "p AS (SELECT a.corpus AS corpus_a, b.corpus AS corpus_b FROM names a JOIN names b ON a.corpus < b.corpus), "
    "j AS (SELECT p.corpus_a, p.corpus_b, coalesce(na.n, 0) AS n_a, coalesce(nb.n, 0) AS n_b, "
    "coalesce(sh.shared, 0) AS shared FROM p LEFT JOIN n na ON na.corpus = p.corpus_a "
    "LEFT JOIN n nb ON nb.corpus = p.corpus_b LEFT JOIN sh USING (corpus_a, corpus_b)) "
    "SELECT corpus_a, corpus_b, n_a, n_b, shared, "
    "CASE WHEN n_a + n_b - shared > 0 THEN shared / (n_a + n_b - shared) END AS jaccard FROM j"
)
ORPHAN_LINES_AUDIT = (
    f"WITH {_LINES}, r AS (SELECT l.line_id, l.file_id, CASE WHEN f.file_id IS NULL THEN 'unknown_file' "
    "WHEN f.corpus IS NULL THEN 'no_corpus' "
    r"WHEN regexp_matches(f.path, '(^|/)[_.][^/]*$') THEN 'hidden_file' END AS reason "
    "FROM lines l LEFT JOIN corpus_files f USING (file_id)) "
    "SELECT reason, count(*) AS n_lines, count(DISTINCT file_id) AS n_files FROM r WHERE reason IS NOT NULL GROUP BY reason"
)
LATE_LINE_REPORT = (
    f"WITH {_LINES}, t AS (SELECT file_id, CAST(written_at AS DATE) AS day, "
    "CAST(floor(date_diff('microsecond', written_at, arrived_at) / 1000000) AS BIGINT) AS lag FROM lines "
    "WHERE written_at IS NOT NULL) SELECT file_id, day, count(*) AS n_lines, count(*) FILTER (WHERE lag > 7200) AS n_late, "
    "max(lag) AS max_lag_seconds FROM t GROUP BY ALL"
)

COUNT_TABLE_TOTALS = (
    f"WITH {_COUNT_FIELDS} SELECT run_id, count(*) AS n_lines, count(*) FILTER (WHERE NOT valid) AS n_invalid, "
    "count(DISTINCT word) AS n_words, CAST(coalesce(sum(cnt), 0) AS BIGINT) AS total FROM counted GROUP BY run_id"
)
LATEST_WORD_COUNTS = (
    f"WITH {_COUNT_FIELDS}, {_RUNS} SELECT input_path, word, arg_max(cnt, (submitted_at, run_id)) AS cnt, "
    "arg_max(run_id, (submitted_at, run_id)) AS run_id FROM run_counts GROUP BY input_path, word"
)
DIFF_COUNT_TABLES = (
    f"WITH {_COUNT_FIELDS}, {_RUNS}, "
    "rk AS (SELECT run_id, input_path, row_number() OVER (PARTITION BY input_path ORDER BY submitted_at DESC, run_id DESC) AS r "
    "FROM runs), two AS (SELECT input_path FROM rk GROUP BY input_path HAVING max(r) >= 2), "
    "nw AS (SELECT c.input_path, c.word, c.cnt FROM run_counts c JOIN rk USING (run_id) WHERE rk.r = 1 "
    "AND c.input_path IN (SELECT input_path FROM two)), "
    "od AS (SELECT c.input_path, c.word, c.cnt FROM run_counts c JOIN rk USING (run_id) WHERE rk.r = 2) "
    "SELECT coalesce(nw.input_path, od.input_path) AS input_path, coalesce(nw.word, od.word) AS word, "
    "nw.cnt AS cnt_new, od.cnt AS cnt_old FROM nw FULL JOIN od ON nw.input_path = od.input_path AND nw.word = od.word "
    "WHERE nw.cnt IS DISTINCT FROM od.cnt"
)
VALIDATE_JOB_ARGUMENTS = (
    "WITH r AS (SELECT DISTINCT ON (run_id) * FROM job_runs), v AS (SELECT run_id, CASE "
    "WHEN job NOT IN ('word_count', 'word_count_separator', 'topk_common_words') THEN 'unknown_job' "
    "WHEN argv IS NULL OR len(argv) <> CASE job WHEN 'word_count' THEN 2 WHEN 'word_count_separator' THEN 3 ELSE 5 END "
    "THEN 'arg_count' "
    r"WHEN list_bool_or(list_transform(argv[1:CASE WHEN job = 'topk_common_words' THEN 4 ELSE 2 END], "
    r"lambda x: regexp_full_match(x, '[ \t\n\r\f\x0B]*'))) THEN 'empty_argument' "
    "WHEN job = 'word_count_separator' AND argv[3] = '' THEN 'empty_separator' "
    "WHEN job = 'topk_common_words' AND NOT coalesce(regexp_full_match(argv[5], '[+-]?[0-9]+') "
    "AND TRY_CAST(argv[5] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false) THEN 'bad_k' END AS reason FROM r) "
    "SELECT run_id, reason IS NULL AS valid, reason FROM v"
)
DETECT_OUTPUT_CONFLICTS = (
    "WITH r AS (SELECT DISTINCT ON (run_id) * FROM job_runs), o AS (SELECT run_id, submitted_at, CASE "
    "WHEN job IN ('word_count', 'word_count_separator') AND len(argv) >= 2 THEN argv[2] "
    "WHEN job = 'topk_common_words' AND len(argv) >= 4 THEN argv[4] END AS output_dir FROM r), "
    "k AS (SELECT *, first_value(run_id) OVER (PARTITION BY output_dir ORDER BY submitted_at, run_id) AS first_run_id "
    "FROM o WHERE output_dir IS NOT NULL) SELECT run_id, output_dir, first_run_id FROM k WHERE run_id <> first_run_id"
)
RESOLVE_RESTART_CHAINS = (
    "WITH RECURSIVE r AS (SELECT DISTINCT ON (run_id) run_id, restart_of FROM job_runs), "
    "e AS (SELECT r.run_id, p.run_id AS parent FROM r LEFT JOIN r p ON r.restart_of = p.run_id), "
    "n AS (SELECT count(*) AS n FROM r), "
    "walk(start, cur, depth) AS (SELECT run_id, run_id, 0 FROM e UNION ALL "
    "SELECT w.start, e.parent, w.depth + 1 FROM walk w JOIN e ON e.run_id = w.cur, n "
    "WHERE e.parent IS NOT NULL AND w.depth <= n.n), "
    "last AS (SELECT start, max(depth) AS depth FROM walk GROUP BY start), "
    "fin AS (SELECT l.start, l.depth, w.cur FROM last l JOIN walk w ON w.start = l.start AND w.depth = l.depth), "
    "ends AS (SELECT f.start, f.depth, f.cur, (SELECT parent FROM e WHERE e.run_id = f.cur) AS par FROM fin f) "
    "SELECT start AS run_id, CASE WHEN par IS NULL THEN cur END AS root_run_id, "
    "CASE WHEN par IS NULL THEN CAST(depth AS INTEGER) END AS depth FROM ends"
)
JOB_RUN_SUMMARY = (
    "WITH r AS (SELECT DISTINCT ON (run_id) * FROM job_runs) SELECT job, coalesce(upper(trim(status)), 'RUNNING') AS status, "
    "count(*) AS n_runs, count(restart_of) AS n_restarts, "
    "avg(date_diff('microsecond', submitted_at, finished_at) / 1e6) AS mean_seconds FROM r GROUP BY ALL"
)

DIFF_RESULTS_FIELDS = f"WITH {_RESULT_KEPT} SELECT run_id, pos, expected, actual FROM paired WHERE fe IS DISTINCT FROM fa"
DIFF_RESULTS_EXACT = (
    "WITH rl AS (SELECT DISTINCT result_line_id, run_id, side, line_no, line FROM result_lines), "
    "lastk AS (SELECT run_id, side, max((line_no, result_line_id)) AS k FROM rl "
    "WHERE line IS NOT NULL AND line <> '' GROUP BY run_id, side), "
    "body AS (SELECT rl.* FROM rl JOIN lastk USING (run_id, side) WHERE (line_no, result_line_id) <= k), "
    "num AS (SELECT *, row_number() OVER (PARTITION BY run_id, side ORDER BY line_no, result_line_id) AS pos FROM body), "
    "e AS (SELECT run_id, pos, line FROM num WHERE side = 'expected'), "
    "a AS (SELECT run_id, pos, line FROM num WHERE side = 'actual') "
    "SELECT coalesce(e.run_id, a.run_id) AS run_id, coalesce(e.pos, a.pos) AS pos, e.line AS expected, a.line AS actual "
    "FROM e FULL JOIN a ON e.run_id = a.run_id AND e.pos = a.pos "
    "WHERE e.line IS NULL OR a.line IS NULL OR e.line <> a.line"
)
GRADE_RESULT_RUNS = (
    f"WITH {_RESULT_KEPT}, runs AS (SELECT DISTINCT run_id FROM rl), "
    "n AS (SELECT run_id, count(*) FILTER (WHERE side = 'expected') AS n_expected, "
    "count(*) FILTER (WHERE side = 'actual') AS n_actual FROM kept GROUP BY run_id), "
    "bad AS (SELECT run_id, count(*) AS nb FROM paired WHERE fe IS DISTINCT FROM fa GROUP BY run_id) "
    "SELECT run_id, coalesce(n_expected, 0) AS n_expected, coalesce(n_actual, 0) AS n_actual, "
    "CAST(CASE WHEN coalesce(n_expected, 0) <> coalesce(n_actual, 0) THEN -4 WHEN coalesce(nb, 0) > 0 THEN -1 ELSE 1 END "
    "AS INTEGER) AS verdict FROM runs LEFT JOIN n USING (run_id) LEFT JOIN bad USING (run_id)"
)

# UTF-16 variant: length in UTF-16 units, ties ordered by UTF-16 code units.
_UTF16_UNITS = (
    "flatten(list_transform(string_split(word, ''), lambda ch: CASE WHEN unicode(ch) > 65535 "
    "THEN [55296 + ((unicode(ch) - 65536) >> 10), 56320 + ((unicode(ch) - 65536) & 1023)] ELSE [unicode(ch)] END))"
)
TOPK_COMMON_WORDS_UTF16 = (
    f"WITH {_LINES}, {_FILES}, {_CLINES}, {_STOP}, {_TAGGED}, {_TTOKENS}, "
    "kept AS (SELECT * FROM ttokens t WHERE length(word) + length(regexp_replace(word, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) >= 5 "
    "AND NOT EXISTS (SELECT 1 FROM stop s WHERE s.word = t.word)), "
    f"{_PER_SOURCE}, {_COMMON} SELECT cnt, word FROM common ORDER BY cnt DESC, {_UTF16_UNITS} LIMIT 10"
)

# Searching, associations and answers for submitted runs.
BUILD_WORD_INDEX = (
    f"WITH {_LINES}, {_FILES}, {_CLINES}, tok AS (SELECT file_id, line_no, unnest(regexp_extract_all(text, '{_TOK_VT}')) AS word FROM clines) "
    "SELECT word, file_id, count(*) AS cnt, min(line_no) AS first_line_no FROM tok GROUP BY word, file_id"
)
COLLOCATIONS = (
    f"WITH {_LINES}, {_FILES}, {_CLINES}, arrays AS (SELECT regexp_extract_all(text, '{_TOK_VT}') AS w FROM clines), "
    "pairs AS (SELECT unnest(w[:-2]) AS x, unnest(w[2:]) AS y FROM arrays WHERE len(w) > 1), "
    "n AS (SELECT x, y, count(*) AS o FROM pairs GROUP BY x, y), "
    "cells AS (SELECT x, y, o, sum(o) OVER (PARTITION BY x) AS r, sum(o) OVER (PARTITION BY y) AS c, sum(o) OVER () AS t FROM n), "
    "g AS (SELECT x, y, o, unnest([[o, r * c], [r - o, r * (t - c)], [c - o, (t - r) * c], [t - r - c + o, (t - r) * (t - c)]]) AS cell, t "
    "FROM cells WHERE o * t > r * c), "
    "s AS (SELECT x, y, o, round(2 * sum(CASE WHEN cell[1] > 0 THEN cell[1]::DOUBLE * ln(cell[1]::DOUBLE / (cell[2]::DOUBLE / t::DOUBLE)) ELSE 0 END), 4) AS score "
    "FROM g GROUP BY x, y, o ORDER BY score DESC, x, y LIMIT 100) "
    "SELECT CAST(row_number() OVER (ORDER BY score DESC, x, y) AS INTEGER) AS rank, x AS first_word, y AS second_word, o AS cnt, score FROM s"
)
CORPUS_KEYWORDS = (
    f"WITH {_LINES}, {_FILES}, {_CLINES}, {_STOP}, {_CTOKENS}, {_KEPT_C}, "
    "n AS (SELECT corpus, word, count(*) AS a FROM kept_c GROUP BY corpus, word), "
    "t AS (SELECT corpus, word, a, sum(a) OVER (PARTITION BY word) - a AS b, sum(a) OVER (PARTITION BY corpus) AS sa, sum(a) OVER () AS total FROM n), "
    "s AS (SELECT corpus, word, a, round(2 * (a * ln(a / (sa * ((a + b)::DOUBLE / total))) + "
    "CASE WHEN b > 0 THEN b * ln(b / ((total - sa) * ((a + b)::DOUBLE / total))) ELSE 0 END), 4) AS score FROM t WHERE a * (total - sa) > b * sa) "
    "SELECT corpus, CAST(row_number() OVER (PARTITION BY corpus ORDER BY score DESC, word) AS INTEGER) AS rank, word, a AS cnt, score FROM s "
    "QUALIFY row_number() OVER (PARTITION BY corpus ORDER BY score DESC, word) <= 20"
)
WORD_COUNT_REGEX_JOB = (
    f"WITH {_LINES}, {_FILES}, {_CLINES}, "
    f"tok AS (SELECT unnest(regexp_extract_all(text, '{_TOK_VT}')) AS word FROM clines WHERE corpus IN ('manuals', 'letters', 'transcripts')) "
    "SELECT word, count(*) AS cnt FROM tok GROUP BY word"
)
WORD_COUNT_STRICT_JOB = (
    "WITH cl AS (SELECT DISTINCT count_line_id, run_id, line FROM count_lines), "
    r"f AS (SELECT count_line_id, run_id, regexp_split_to_array(line, '[ \t\f\x0B]+') AS p FROM cl), "
    "v AS (SELECT count_line_id, run_id, p[1] AS word, CASE WHEN p[1] <> '' AND regexp_full_match(p[2], '[+-]?[0-9]+') "
    "THEN TRY_CAST(p[2] AS BIGINT) END AS cnt FROM f), "
    "bad AS (SELECT run_id, min(count_line_id) AS failed_line_id FROM v WHERE cnt IS NULL GROUP BY run_id) "
    "SELECT run_id, word, CAST(sum(cnt) AS BIGINT) AS cnt, NULL AS failed_line_id FROM v "
    "WHERE run_id NOT IN (SELECT run_id FROM bad) GROUP BY run_id, word "
    "UNION ALL SELECT run_id, NULL, NULL, failed_line_id FROM bad"
)
EXPECTED_RESULTS_FOR_RUNS = (
    f"WITH {_LINES}, {_FILES}, {_CLINES}, {_CTOKENS}, "
    "runs AS (SELECT DISTINCT run_id, regexp_extract(argv[1], '^/data/corpora/(.*)$', 1) AS a, regexp_extract(argv[2], '^/data/corpora/(.*)$', 1) AS b, "
    "regexp_extract(argv[3], '^/data/stop/(.*)[.]txt$', 1) AS l, TRY_CAST(argv[5] AS INTEGER) AS k FROM job_runs "
    "WHERE job = 'topk_common_words' AND len(argv) = 5 AND regexp_full_match(argv[5], '[+-]?[0-9]+')), "
    f"stops AS (SELECT list_name, unnest(regexp_extract_all(entry, '{_TOK_VT}')) AS word FROM stop_lines), "
    "n AS (SELECT corpus, word, count(*) AS cnt FROM ctokens WHERE length(word) >= 5 GROUP BY corpus, word), "
    "scored AS (SELECT run_id, k, x.word, least(x.cnt, y.cnt) AS cnt FROM runs JOIN n x ON x.corpus = a JOIN n y ON y.corpus = b AND y.word = x.word "
    "WHERE l IN (SELECT list_name FROM stop_lines) AND NOT EXISTS (SELECT 1 FROM stops s WHERE s.list_name = l AND s.word = x.word)), "
    "ranked AS (SELECT run_id, k, CAST(row_number() OVER (PARTITION BY run_id ORDER BY cnt DESC, word) AS INTEGER) AS rank, cnt, word FROM scored) "
    "SELECT run_id, rank, cnt, word FROM ranked WHERE rank <= k"
)
RUN_WORD_COUNT_QUEUE = (
    f"WITH {_LINES}, {_FILES}, {_CLINES}, "
    "runs AS (SELECT DISTINCT run_id, submitted_at, argv[1] AS input, argv[2] AS output, "
    "CASE WHEN job = 'word_count' THEN E' \\t\\n\\r\\f' ELSE argv[3] END AS sep, len(argv) = CASE WHEN job = 'word_count' THEN 2 ELSE 3 END "
    "AND coalesce(trim(argv[1], E' \\t\\n\\r\\f\\v'), '') <> '' AND coalesce(trim(argv[2], E' \\t\\n\\r\\f\\v'), '') <> '' "
    "AND (job = 'word_count' OR coalesce(argv[3], '') <> '') AS good FROM job_runs WHERE job IN ('word_count', 'word_count_separator')), "
    "fed AS (SELECT *, EXISTS (SELECT 1 FROM corpus_files f WHERE '/data/corpora/' || f.corpus = input) AS has_input FROM runs), "
    "o AS (SELECT *, CASE WHEN NOT good THEN 'bad_arguments' WHEN EXISTS (SELECT 1 FROM fed e WHERE e.good AND e.has_input AND e.output = fed.output "
    "AND (e.submitted_at, e.run_id) < (fed.submitted_at, fed.run_id)) THEN 'output_exists' WHEN NOT has_input THEN 'no_input' ELSE 'written' END AS outcome FROM fed), "
    "tasks AS (SELECT DISTINCT input, sep FROM o WHERE outcome = 'written'), "
    "tok AS (SELECT input, sep, unnest(string_split(translate(text, sep, repeat(chr(1), length(sep))), chr(1))) AS word "
    "FROM tasks JOIN clines ON '/data/corpora/' || corpus = input), "
    "n AS (SELECT input, sep, count(DISTINCT word) AS n_words, count(*) AS n_tokens FROM tok WHERE word <> '' GROUP BY input, sep) "
    "SELECT run_id, outcome, CASE WHEN outcome = 'written' THEN coalesce(n_words, 0) END AS n_words, "
    "CASE WHEN outcome = 'written' THEN coalesce(n_tokens, 0) END AS n_tokens FROM o LEFT JOIN n USING (input, sep)"
)
